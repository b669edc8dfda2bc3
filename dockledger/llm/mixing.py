"""Interleave corpus sources so that every contiguous range follows the target mixture weights.

Each source is shuffled and split into fixed-size blocks. As in proportionate-fair scheduling
(Baruah et al., 1996), block ``j`` of a source with weight ``w`` is released at slot
``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned the released
block with the earliest deadline. After any number of slots, every source deviates from its target
share by less than one block.

Slots are partitioned into frames that are scheduled in parallel. Each frame inherits the blocks
still pending at its start, so the result matches a single sequential pass over all slots without
requiring a global sort of the corpus.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.llm.expressions import let
from dockledger.session import shuffle_partitions

Weights = Mapping[str | None, float]

# Slots per frame, raised to the number of sources if that is larger. Does not affect the schedule.
_FRAME_SLOTS = 1024

# Maximum denominator for integer weights: exceeds double precision but still fits in a bigint.
_WEIGHT_SCALE = 2**62


def tempered_weights(
    documents: DataFrame, exponent: float = 0.7, size: Column | None = None
) -> dict[str | None, float]:
    """Weight sources by total ``size`` raised to ``exponent``. Below 1, upsamples small sources."""
    return {
        source: total**exponent
        for source, total in _total_size_by_source(_with_size(documents, size)).items()
    }


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    block_size: int = 1,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to positions in a weighted interleaving of their ``source`` values.

    ``size`` is the document size, e.g. in tokens, and defaults to 1. Each block holds exactly
    ``block_size`` units, so a document may continue in its source's next block. The mix has
    ``slots`` blocks, by default just enough to include every document. An exhausted source restarts
    in a new epoch.

    Returns one row per (document, block) pair. Adds or replaces these columns: ``position`` (read
    order), ``slot``, the source's ``block`` with its ``release`` and ``deadline``, ``epoch``,
    ``start`` and exclusive ``end`` (the slice of the document in the block), and ``target_weight``
    (the source's weight, normalized over the sources in the mix).

    A null source is treated as a separate source. Sources without a positive weight are dropped,
    and the weights of absent sources are redistributed. Sizes that are null or below 1 count as 1.
    Duplicate rows and rows with a null id are kept. Deadline ties are broken by source sort order.
    Empty input returns an empty result.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    sized_df = _with_size(documents, size)
    totals = {
        source: total
        for source, total in _total_size_by_source(sized_df).items()
        if weights.get(source)
    }
    shares = _to_integer_weights([weights[source] for source in totals])
    period = sum(shares)
    if slots is None:
        block_counts = (-(-total // block_size) for total in totals.values())
        slots = max(
            (-(-n * period // s) for n, s in zip(block_counts, shares, strict=True)),
            default=0,
        )
    total_weight = math.fsum(weights[source] for source in totals)
    plan_columns = {
        "name": pa.array(list(totals), pa.string()),
        "number": pa.array(range(len(totals)), pa.int32()),
        "total": pa.array(totals.values(), pa.int64()),
        "weight": pa.array(
            [float(weights[source]) / total_weight for source in totals], pa.float64()
        ),
        "reach": pa.array(
            [-(-slots * s // period) * block_size for s in shares], pa.int64()
        ),
    }
    plan_df = documents.sparkSession.createDataFrame(pa.table(plan_columns))
    joined_df = sized_df.join(
        F.broadcast(plan_df), F.col("source").eqNullSafe(F.col("name"))
    )
    chunks_df = _split_into_blocks(_with_offsets(joined_df, seed), block_size)
    # Force a sort-merge join: the optimizer is unaware the schedule grows with the corpus and would broadcast it.
    schedule_df = schedule_blocks(documents.sparkSession, shares, slots).hint("merge")
    mixed_df = chunks_df.join(schedule_df, ["number", "block"])
    output_exprs = {
        "position": f"slot * {block_size} + greatest(begin - block * {block_size}, 0)",
        "slot": "slot",
        "block": "block",
        "release": "release",
        "deadline": "deadline",
        "epoch": "epoch",
        "start": f"greatest(block * {block_size} - begin, 0)",
        "end": f"least((block + 1) * {block_size} - begin, size)",
        "target_weight": "weight",
    }
    document_cols = [
        F.col("document")[name].alias(name)
        for name in documents.drop(*output_exprs).columns
    ]
    return mixed_df.select(
        *document_cols,
        *(F.expr(expr).alias(name) for name, expr in output_exprs.items()),
    )


def schedule_blocks(
    spark: SparkSession, shares: list[int], slots: int, frame_slots: int = _FRAME_SLOTS
) -> DataFrame:
    """Build an earliest-deadline-first schedule, numbering sources by their index in ``shares``.

    Returns each ``slot`` with its source's ``number``, ``block``, ``release`` and ``deadline``.
    Within a frame, blocks are processed in deadline order, and each is assigned the first free slot
    at or after its release.
    """
    frame_size = max(frame_slots, len(shares))
    source_arrays = [
        pa.array(range(len(shares)), pa.int32()),
        pa.array(shares, pa.int64()),
    ]
    sources_df = spark.createDataFrame(
        pa.table(source_arrays, ["number", "share"])
    ).selectExpr(
        "number",
        "CAST(share AS DECIMAL(19, 0)) AS share",
        f"CAST({sum(shares)} AS DECIMAL(19, 0)) AS period",
    )
    # Frames are keyed by their first slot. Within a frame, a source releases blocks [low, high).
    quotas_df = (
        spark.range(0, max(slots, 0), frame_size)
        .toDF("frame")
        .crossJoin(F.broadcast(sources_df))
        .withColumn("low", F.expr("(frame * share + period - 1) DIV period"))
        .withColumn(
            "high", F.expr(f"((frame + {frame_size}) * share + period - 1) DIV period")
        )
    )
    blocks_df = (
        quotas_df.withColumn("block", F.expr("explode(sequence(low - 1, high - 1))"))
        .filter("block >= 0")
        .withColumn("release", F.expr("block * period DIV share"))
        .withColumn("deadline", F.expr("((block + 1) * period + share - 1) DIV share"))
        .select(
            "frame",
            "low",
            F.struct("deadline", "number", "block", "release").alias("job"),
        )
    )
    ready_df = (
        blocks_df.filter("job.release >= frame")
        .select("frame", "job")
        .union(_backlog_by_frame(quotas_df, blocks_df))
        .withColumn("wanted", F.expr("greatest(job.release - frame, 0)"))
        .withColumn("places", F.expr(f"least({slots} - frame, {frame_size})"))
    )
    return _assign_slots(ready_df, earliest_first=True).selectExpr(
        "frame + place AS slot", "job.*"
    )


def _backlog_by_frame(quotas_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return every ``job`` that is released but still unscheduled at the start of each ``frame``.

    Each slot consumes one block, so the backlog size depends only on the release times. If the
    backlog has stayed at or above ``level`` since some slot, fewer than ``level`` pending blocks
    predate that slot, so each level can be matched to one block released since then. Only a
    source's most recent block can be pending, and levels are assigned latest deadline first.
    """
    release_window = Window.partitionBy("frame").orderBy("job.release", "job.number")
    released_count = F.sum(F.expr("if(job.release < frame, low, 1)")).over(
        release_window
    )
    level_increases_df = (
        blocks_df.withColumn("level", released_count - F.col("job.release"))
        .filter("job.release >= frame")
        .groupBy("frame", "level")
        .agg(F.max("job.release").alias("rise"))
    )
    backlog_df = quotas_df.groupBy("frame").agg(
        (F.sum("low") - F.col("frame")).alias("places")
    )
    level_window = Window.partitionBy("level").orderBy("frame")
    levels_df = (
        backlog_df.filter("places > 0")
        .withColumn("level", F.expr("explode(sequence(1L, places))"))
        .unionByName(level_increases_df, allowMissingColumns=True)
        .withColumn(
            "since",
            F.max("rise").over(
                level_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("places IS NOT NULL")
    )
    latest_blocks_df = blocks_df.filter("job.release < frame AND frame < job.deadline")
    recency_window = Window.partitionBy("frame").orderBy(
        F.desc("since"), F.asc_nulls_first("level")
    )
    candidates_df = (
        latest_blocks_df.withColumn("since", F.col("job.release"))
        .unionByName(levels_df, allowMissingColumns=True)
        .withColumn("wanted", F.count("level").over(recency_window))
        .withColumn("places", F.count("level").over(Window.partitionBy("frame")))
        .filter("job IS NOT NULL")
    )
    return _assign_slots(candidates_df, earliest_first=False).select("frame", "job")


def _assign_slots(jobs_df: DataFrame, earliest_first: bool) -> DataFrame:
    """Assign each ``job``, ordered by deadline, the first free ``place`` at or after ``wanted``.

    Assignment is per frame, with capacity ``places``. Jobs with no available slot are dropped.
    """
    # The accumulator is copied at every step, which is far cheaper for bytes than for arrays.
    next_free_sql = "instr(string(substring(done.free, wanted + 1)), '.')"
    update_sql = """struct(
        if(ahead = 0, done.free, overlay(done.free, binary('x'), wanted + ahead)) AS free,
        concat(done.taken, string(if(ahead = 0, -1, wanted + ahead - 1)), ' ') AS taken)"""
    assignments_sql = f"""aggregate(
        CAST(queue.wanted AS array<int>),
        struct(binary(repeat('.', int(places))) AS free, '' AS taken),
        (done, wanted) -> {let("ahead", next_free_sql, update_sql)},
        done -> CAST(split(rtrim(done.taken), ' ') AS array<int>))"""
    queue = F.sort_array(F.collect_list(F.struct("job", "wanted")), earliest_first)
    return (
        jobs_df.groupBy("frame")
        .agg(queue.alias("queue"), F.max("places").alias("places"))
        .selectExpr(
            "frame", f"inline(arrays_zip(queue.job, {assignments_sql})) AS (job, place)"
        )
        .filter("place >= 0")
    )


def _with_size(documents: DataFrame, size: Column | None) -> DataFrame:
    size_col = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    return documents.select(
        F.col("source").cast("string"),
        size_col.cast("bigint").alias("size"),
        F.col("doc_id"),
        F.struct("*").alias("document"),
    )


def _total_size_by_source(df: DataFrame) -> dict[str | None, int]:
    return dict(df.groupBy("source").sum("size").orderBy("source").collect())


def _to_integer_weights(weights: list[float]) -> list[int]:
    """Convert decimal weights to proportional integers, within 1 part in :data:`_WEIGHT_SCALE`."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total_weight = sum(exact_weights)
    normalized = [weight / total_weight for weight in exact_weights]
    scale = min(math.lcm(*(share.denominator for share in normalized)), _WEIGHT_SCALE)
    return [max(1, round(share * scale)) for share in normalized]


def _with_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``: the cumulative size of the preceding documents in the shuffled source.

    Documents are ordered by a hash whose leading bits split each source into evenly sized buckets.
    The running sum is computed within each bucket, then added to the total of the earlier buckets.
    """
    bucket_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    hashed_df = df.withColumns(
        {"draw": sort_key, "stratum": F.shiftright(sort_key, 64 - bucket_bits)}
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source_window = running_window.partitionBy("number").orderBy("stratum")
    bucket_window = running_window.partitionBy("number", "stratum").orderBy(
        "draw", "doc_id"
    )
    bucket_offsets_df = (
        hashed_df.groupBy("number", "stratum")
        .agg(F.sum("size").alias("held"))
        .withColumn("before", F.sum("held").over(source_window) - F.col("held"))
    )
    return hashed_df.join(bucket_offsets_df, ["number", "stratum"]).withColumn(
        "offset", F.col("before") + F.sum("size").over(bucket_window) - F.col("size")
    )


def _split_into_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Explode each document into one row per epoch and block, up to its source's size budget."""
    blocks_sql = (
        f"sequence(begin DIV {block_size}, (begin + size - 1) DIV {block_size})"
    )
    return (
        df.filter("offset < reach")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (reach - offset - 1) DIV total))")
        )
        .withColumn("begin", F.expr("epoch * total + offset"))
        .withColumn("block", F.expr(f"explode({blocks_sql})"))
    )
