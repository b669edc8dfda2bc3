"""Queries that run each operator on a full table in a folder and return cheap-to-compare output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm import (
    decontamination,
    embedding_dedup,
    language,
    mixing,
    pii,
    quality,
    recompression,
    simhash,
    suffix_dedup,
    url_filter,
)
from dockledger.llm.tables import held_out, read_table

# The crawl policy, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Roughly one 2,000-token training sequence.
BLOCK_CHARACTERS = 8192


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the held-out set."""
    labels = read_table(spark, folder, "labels")
    return labels.filter((F.col("quality") == 1) & ~held_out()).select("doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained on positive labels and the unlabelled corpus."""
    documents = read_table(spark, folder, "documents")
    scores = quality.score_documents(documents, trusted_documents(spark, folder))
    return scores.select(
        "doc_id", held_out(), "score", F.expr("int(score >= 0.5) AS predicted")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    detections = pii.find_personal_data(documents, pii.default_span_model(spark))
    count_columns = [
        F.expr(
            f"bigint(size(filter(spans, span -> span.certain AND span.kind = '{kind}')))"
        ).alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *count_columns,
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a read order in character blocks that covers the corpus and upweights small sources."""
    documents = read_table(spark, folder, "documents")
    doc_sizes = documents.select(
        "doc_id", "source", F.length("text").alias("characters")
    )
    size = F.col("characters")
    weights = mixing.tempered_weights(doc_sizes, size=size)
    return mixing.mix_sources(doc_sizes, weights, size, BLOCK_CHARACTERS).drop(
        "characters"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched item ids and minimum edit distance."""
    documents = read_table(spark, folder, "documents")
    matches = decontamination.find_benchmark_matches(
        documents, read_table(spark, folder, "benchmark")
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    return (
        documents.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "min_edits IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "min_edits",
        )
    )


def later_copies_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that also occur earlier."""
    deduped = suffix_dedup.deduplicate_substrings(
        read_table(spark, folder, "documents"), min_bytes=100
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the crawl policy to each page. Pages that match no rule are allowed."""
    rules = url_filter.rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(read_table(spark, folder, "pages"), rules)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95 and its connected component."""
    embeddings = read_table(spark, folder, "embeddings")
    return embedding_dedup.near_duplicate_vectors(embeddings, min_cosine=0.95)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once."""
    documents = read_table(spark, folder, "documents")
    return recompression.remove_repeated_passages(documents, min_words=35).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    documents = read_table(spark, folder, "documents")
    groups = simhash.near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out documents."""
    documents = read_table(spark, folder, "documents")
    model = language.fit_language_filter(documents.filter(~held_out()))
    predictions = language.identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _total_length(spans_column: str) -> Column:
    return F.expr(
        f"aggregate({spans_column}, 0L, (total, span) -> total + span.end - span.start)"
    )
