"""Test the generic operators against brute-force results on multi-partition data."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dockledger.operators.asof import as_of_join
from dockledger.operators.dedupe import Deduplicator
from dockledger.operators.fuzzy import fuzzy_match_names
from dockledger.operators.lookup import lookup_join
from dockledger.operators.ordered import Ordering, rank_descending
from dockledger.plans.quality import supplier_name_matches
from dockledger.sources.feeds import Feeds
from tests.support import assert_same_rows, frame, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

DDL = "key string, row_id bigint, value int"


@pytest.fixture
def skewed():
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 5 + list("abcdefg")
    return [(rng.choice(keys), row_id, rng.randint(-3, 9)) for row_id in range(2000)]


def groups(rows):
    sorted_rows = sorted(rows, key=lambda row: row[0] or "")
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def test_deduplicator_keeps_one_eligible_row_per_key(spark, skewed):
    deduplicator = Deduplicator(("key",), ("value", "row_id"), highest=True)
    result = deduplicator.pick(
        frame(spark, DDL, [*skewed, ("lone", -1, 9)]), eligible="value < 9"
    )
    eligible = groups(row for row in skewed if row[2] < 9)
    assert_same_rows(
        collect_rows(result),
        [max(group, key=lambda r: (r[2], r[1])) for group in eligible],
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    labels = {"hot": "H", "a": "A", "unused": "U"}
    lookup_df = frame(spark, "key string, label string", labels.items())
    expected = [
        (*row, labels.get(row[0]))
        for row in skewed
        if how == "left" or row[0] in labels
    ]
    assert_same_rows(
        collect_rows(lookup_join(frame(spark, DDL, skewed), lookup_df, "key", how)),
        expected,
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = frame(spark, "key string, label string", [("hot", "H")])
    result = lookup_join(frame(spark, DDL, skewed), lookup_df, "key").select(
        "key", F.spark_partition_id()
    )
    partition_ids = [partition for key, partition in result.collect() if key == "hot"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


@pytest.mark.parametrize("within", [(), ("key",)])
def test_running_totals_accumulate_across_slices(spark, skewed, within):
    ordering = Ordering(within, ("row_id",))
    sliced_df = ordering.slice(frame(spark, DDL, skewed))
    assert sliced_df.filter("key = 'hot'").select("_slice").distinct().count() > 2
    expected = [
        (*row, row_number, sum(preceding[2] for preceding in group[:row_number]))
        for group in (groups(skewed) if within else [skewed])
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        collect_rows(ordering.running_totals(sliced_df, place="1", total="value")),
        expected,
    )


def test_global_running_totals_keep_partitions_balanced(spark, skewed):
    ordering = Ordering((), ("row_id",))
    totals = ordering.running_totals(
        ordering.slice(frame(spark, DDL, skewed)), place="1"
    )
    partition_ids = [
        partition
        for _, partition in totals.select("place", F.spark_partition_id()).collect()
    ]
    assert [partition_ids.count(partition) for partition in range(5)] == pytest.approx(
        [400] * 5, rel=0.2
    )


def test_finds_previous_row_across_empty_slices(spark, skewed):
    ordering = Ordering(("key",), ("row_id",))
    filtered_df = ordering.slice(frame(spark, DDL, skewed)).filter(
        "row_id NOT BETWEEN 50 AND 1950"
    )
    expected = [
        (row[1], previous and previous[1])
        for group in groups(row for row in skewed if not 50 <= row[1] <= 1950)
        for previous, row in zip([None, *group], group, strict=False)
    ]
    result = ordering.with_previous(filtered_df, "row_id")
    assert_same_rows(collect_rows(result, "row_id", "previous.row_id"), expected)


def test_ties_share_a_rank(spark, skewed):
    keyed_rows = [row for row in skewed if row[0]]
    expected = [
        (row[1], 1 + sum(other[2] > row[2] for other in group))
        for group in groups(keyed_rows)
        for row in group
    ]
    result = rank_descending(frame(spark, DDL, keyed_rows), ["key"], "value", "rank")
    assert_same_rows(collect_rows(result, "row_id", "rank"), expected)


def test_as_of_join_matches_latest_state_on_or_before_each_day(spark):
    states = [
        ("a", 10, "first"),
        ("a", 20, None),
        ("a", 30, "last"),
        (None, 1, "keyless"),
    ]
    rows = [("a", day) for day in (9, 10, 19, 25, 99, None)] + [("b", 15), (None, 15)]
    result = as_of_join(
        frame(spark, "key string, day int", rows),
        frame(spark, "key string, since int, state string", states),
        *("key", "day", "since", ["state"]),
    )
    expected_states = [None, "first", "first", None, "last", None, None, None]
    expected = [(*row, state) for row, state in zip(rows, expected_states, strict=True)]
    assert_same_rows(collect_rows(result), expected)


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(costs[-1] + 1, prev_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


def nearest(spelling, names, max_distance=2):
    normalised = spelling.strip(" ").lower()
    distance, name = min(
        (edit_distance(normalised, name.strip(" ").lower()), name) for name in names
    )
    return (
        (spelling, name, distance)
        if distance <= max_distance
        else (spelling, None, None)
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_match_with_blocking_equals_brute_force(spark, limit):
    rng = random.Random(limit)

    def generate_strings(count):
        alphabet = "abBé \N{DELIVERY TRUCK}"
        return {
            "".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(count)
        }

    names = generate_strings(25)
    spellings = generate_strings(600)
    result = fuzzy_match_names(
        frame(spark, "typed string", zip(spellings)),
        "typed",
        frame(spark, "proper string", zip(names)),
        "proper",
        limit,
    )
    assert_same_rows(
        collect_rows(result),
        [nearest(spelling, names, limit) for spelling in spellings],
    )


def test_supplier_spellings_match_nearest_canonical_name(spark, realistic_folder):
    feeds = Feeds(spark, realistic_folder)
    names = [row.supplier for row in feeds.read("supplier_list").collect()]
    counts = (
        feeds.orders().dropna(subset="supplier").groupBy("supplier").count().collect()
    )
    expected = [(*nearest(spelling, names), count) for spelling, count in counts]
    assert_same_rows(
        collect_rows(supplier_name_matches(spark, realistic_folder)), expected
    )
