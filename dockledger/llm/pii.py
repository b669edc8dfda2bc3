"""Detect and redact personal data (PII) in a single Spark SQL pass with no shuffle.

High-recall generators produce overlapping candidate spans. Well-formed addresses, card numbers and
international phone numbers are accepted by rule and marked ``certain``. Every other candidate is
scored by gradient-boosted trees on its format and context, and is accepted if its calibrated
probability meets the threshold for its kind. Access tokens and keys count as PII and are
distinguished from checksums by their context.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.text import sql_text
from dockledger.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from dockledger.llm.expressions import let, prefix_scan_sql
from dockledger.llm.pii_candidates import FEATURES, KINDS, candidates, feature_array_sql
from dockledger.llm.pii_examples import generate_labelled_examples


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, Platt scaling parameters and per-kind thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: str) -> str:
        """Return SQL for the PII spans detected in ``text``, sorted by start and then kind."""
        margin = self.trees.sql(
            [f"features[{index}]" for index in range(len(FEATURES))]
        )
        calibrated = f"1 / (1 + exp(-({self.slope}D * ({margin}) + {self.intercept}D)))"
        probability = (
            f"if(span.certain, 1D, {let('features', feature_array_sql(), calibrated)})"
        )
        thresholds = ", ".join(f"{self.thresholds[kind]}D" for kind in KINDS)
        # Spans with the same start sort by descending length, then by descending confidence.
        scored = f"""transform({candidates(f"coalesce({text}, '')")}, span -> struct(
            span.start, -span.end AS minus_end, NOT span.certain AS learnt,
            -{probability} AS doubt, span.kind))"""
        meets_threshold = f"-span.doubt >= array({thresholds})[span.kind]"
        accepted = f"sort_array(filter({scored}, span -> {meets_threshold}))"
        should_keep = (
            "(span, n) -> NOT span.learnt OR n = 0 OR -span.minus_end > reach[n - 1]"
        )
        running_max_end = prefix_scan_sql(
            "transform(taken, span -> -span.minus_end)", "greatest({}, {})"
        )
        deduplicated = let(
            "taken",
            accepted,
            let("reach", running_max_end, f"filter(taken, {should_keep})"),
        )
        ordered = f"""sort_array(transform({deduplicated}, span -> struct(
            span.start, span.kind, -span.minus_end AS end, span.learnt, span.doubt)))"""
        return f"""transform({ordered}, span -> struct(
            array({", ".join(map(sql_text, KINDS))})[span.kind] AS kind, span.start, span.end,
            NOT span.learnt AS certain, -span.doubt AS probability))"""


def fit_span_model(
    labelled_df: DataFrame, precision: float = 0.98, max_texts: int = 50_000
) -> SpanModel:
    """Fit a model on at most ``max_texts`` rows of ``text`` with ``spans`` of (kind, start, end).

    A candidate is positive if it lies within a labelled span of the same kind and covers more than
    half of it. Two thirds of the texts are used for training. The rest are held out to calibrate
    the model and pick the lowest threshold per kind that meets ``precision``, with a floor of 0.5.
    Null texts and spans are treated as empty. Raises ``ValueError`` if either split has no
    candidates.
    """
    sample_df = (
        labelled_df.select("text", "spans").orderBy(F.xxhash64("text")).limit(max_texts)
    )
    kind_sql = f"array({', '.join(map(sql_text, KINDS))})[span.kind]"
    label_sql = f"""exists(spans, known -> known.kind = {kind_sql} AND known.start <= span.start
        AND span.end <= known.end AND 2 * (span.end - span.start) > known.end - known.start)"""
    examples_df = (
        sample_df.repartition(sample_df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("span", F.explode(F.expr(candidates("coalesce(text, '')"))))
        .filter("NOT span.certain")
        .groupBy(
            F.expr("pmod(hash(text), 3) = 0"),
            F.expr(f"coalesce({label_sql}, false)"),
            "span.kind",
            F.expr(feature_array_sql()).alias("features"),
        )
        .count()
    )
    rows = sorted(map(tuple, examples_df.collect()))
    if len({row[0] for row in rows}) < 2:
        raise ValueError("the labelled texts hold too few candidates to learn from")
    is_holdout, labels, kinds, features, counts = map(np.array, zip(*rows, strict=True))
    labels = labels.astype(float)
    trees = BoostedTrees.fit(
        features[~is_holdout], labels[~is_holdout], counts[~is_holdout]
    )
    margins, labels, kinds, counts = (
        values[is_holdout]
        for values in (trees.margins(features), labels, kinds, counts)
    )
    slope, intercept = platt_scaling(margins, labels, counts).tolist()
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        name: _threshold_for_precision(
            *(values[kinds == index] for values in (probabilities, labels, counts)),
            precision,
        )
        for index, name in enumerate(KINDS)
    }
    return SpanModel(trees, slope, intercept, thresholds)


def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on the built-in synthetic examples."""
    return fit_span_model(generate_labelled_examples(spark))


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans`` with the PII detected in the full ``text`` of each row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag
    for rule-based matches, and a ``probability``. Rule-based spans are always included; any other
    span is dropped if it is contained in an earlier one. Null or empty text has no spans. Rows are
    processed independently, so all rows and other columns are preserved, and empty input returns an
    empty result.
    """
    return documents.withColumn("spans", F.expr(model.spans("text")))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` in ``text`` with tags such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including nulls,
    and all other columns are left unchanged.
    """

    def slice_sql(start: str, end: str) -> str:
        # Fixed-width UTF-32 slices without a scan. Prepend a BOM, as the decoder strips the first.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(X'0000FEFF' || {byte_slice}, 'UTF-32')"

    segments = f"""transform(spans, (span, n) -> if(span.start < reach[n], '',
        {slice_sql("reach[n]", "span.start")} || '<' || upper(span.kind) || '>'))"""
    joined = f"array_join({segments}, '') || {slice_sql('reach[size(spans)]', 'length(text)')}"
    running_max_end = prefix_scan_sql("array(0) || spans.end", "greatest({}, {})")
    tagged = let(
        "wide",
        "encode(make_valid_utf8(text), 'UTF-32')",
        let("reach", running_max_end, joined),
    )
    redacted = let("spans", model.spans("text"), f"if(size(spans) = 0, text, {tagged})")
    return documents.withColumn("text", F.expr(redacted))


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, counts: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_counts = counts * (probabilities >= threshold)
        if accepted_counts @ labels >= precision * accepted_counts.sum():
            break
    return float(threshold)
