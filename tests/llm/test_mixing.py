"""Tests that source mixing matches a sequential schedule and stays within one block of target."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dockledger.llm.mixing import mix_sources, schedule_blocks, tempered_weights
from dockledger.session import settings
from tests.support import LARGE_DATA_CONF, frame, collect_rows

DDL = "doc_id bigint, source string, tokens int"


def earliest_deadline_first(weights, num_slots):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    slot_counts = Counter()
    for slot in range(num_slots):
        released = [
            s for s in sorted(shares) if math.floor(slot_counts[s] / shares[s]) <= slot
        ]
        source = min(
            released, key=lambda s: math.ceil((slot_counts[s] + 1) / shares[s])
        )
        slot_counts[source] += 1
        yield source


def max_lag(sources, shares):
    slot_counts, lag = Counter(), 0
    for num_slots, source in enumerate(sources, 1):
        slot_counts[source] += 1
        lag = max(
            lag,
            *(
                abs(slot_counts[name] - num_slots * share)
                for name, share in shares.items()
            ),
        )
    return lag


@pytest.mark.parametrize(
    "weights", [{"a": 50, "b": 30, "c": 20}, {"a": 17, "b": 1, "c": 1, "d": 2}]
)
def test_slot_assignment_matches_earliest_deadline_first(spark, weights):
    df = frame(spark, DDL, [(doc_id, "aabcd"[doc_id % 5], 1) for doc_id in range(60)])
    mixed = (
        mix_sources(df, weights | {"absent": 9}, slots=130)
        .orderBy("position")
        .collect()
    )
    assert [row.slot for row in mixed] == list(range(130))
    assert [row.source for row in mixed] == list(earliest_deadline_first(weights, 130))
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_blocks_are_full_and_cover_all_documents_regardless_of_partitioning(spark):
    rows = [(n, ["hot", "hot", "b", None][n % 4], n * 7 % 45) for n in range(90)]
    rows += [(None, "b", None), (100, "tiny", 300), (101, "tiny", 5), (101, "tiny", 5)]
    corpus = frame(spark, DDL, rows)
    size = F.col("tokens")
    weights = tempered_weights(corpus, size=size)
    mixed = (
        mix_sources(corpus, weights, size, block_size=32).orderBy("position").collect()
    )

    ends = [row.position + row.end - row.start for row in mixed]
    assert [row.position for row in mixed] == [0, *ends[:-1]] and ends[-1] % 32 == 0
    actual_tokens = Counter()
    expected_tokens = Counter()
    for row in mixed:
        actual_tokens[row.doc_id] += (row.end - row.start) * (row.epoch == 0)
    for doc_id, _, tokens in rows:
        expected_tokens[doc_id] += tokens or 1
    assert actual_tokens == expected_tokens
    shares = {row.source: row.target_weight for row in mixed}
    assert shares == pytest.approx(
        {s: w / sum(weights.values()) for s, w in weights.items()}, abs=1e-3
    )
    assert max_lag({row.slot: row.source for row in mixed}.values(), shares) < 1

    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 3}):
        repartitioned_mix = mix_sources(
            corpus.repartition(5), weights, size, block_size=32
        )
        assert repartitioned_mix.orderBy("position").collect() == mixed


@pytest.mark.parametrize(
    "shares",
    [[1], [5, 3, 2], [9001, 4003, 1, 7, 30, 31, 500, 2], [3**n for n in range(12)]],
)
def test_multi_frame_schedule_matches_single_pass_earliest_deadline_first(
    spark, shares
):
    schedule_df = schedule_blocks(spark, shares, 2003, frame_slots=7).orderBy("slot")
    expected = earliest_deadline_first(dict(enumerate(shares)), 2003)
    assert collect_rows(schedule_df, "slot", "number") == list(enumerate(expected))


@pytest.mark.parametrize(
    "sizes",
    [[5_000_000, 1, *range(500_000, 500_019)], [5_000_000, *range(1, 10_101)]],
    ids=["a tiny source", "thousands of sources"],
)
def test_long_mix_stays_within_one_block_of_target_weights(spark, sizes):
    weights = {f"s{i}": size**0.7 for i, size in enumerate(sizes)}
    total_weight = math.fsum(weights.values())
    num_slots = 50_000
    df = frame(
        spark, DDL, [(doc_id, source, 1) for doc_id, source in enumerate(weights)]
    )
    mixed = sorted(
        mix_sources(df, weights, slots=num_slots).collect(), key=lambda row: row.slot
    )
    assert [row.slot for row in mixed] == list(range(num_slots))

    # A source's lag peaks just before one of its slots or at the end; its lead peaks just after.
    slot_counts, lag = Counter(), 0
    for row in mixed:
        share = weights[row.source] / total_weight
        prev_count = slot_counts[row.source]
        lag = max(
            lag, row.slot * share - prev_count, prev_count + 1 - (row.slot + 1) * share
        )
        slot_counts[row.source] += 1
    lag = max(
        lag,
        *(
            num_slots * weight / total_weight - slot_counts[name]
            for name, weight in weights.items()
        ),
    )
    assert lag < 1
    assert all(row.target_weight == weights[row.source] / total_weight for row in mixed)
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    df = frame(
        spark,
        "doc_id bigint, source string, slot string, size string",
        [(1, "a", "x", "y")],
    )
    assert collect_rows(mix_sources(df, {"a": 0.1}), "doc_id", "size", "slot") == [
        (1, "y", 0)
    ]
