"""Key range predicates for data skipping when scanning sorted Parquet files for a batch of keys."""

from itertools import count, pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 48

# Maximum number of fine-grained ranges to collect before merging the closest ones.
_FINE_RANGES = 4096


def key_range_predicate(batch: DataFrame, key: str) -> str:
    """Build a SQL predicate that covers the batch's keys with at most :data:`MAX_RANGES` ranges.

    Keys are grouped into ranges by prefix. Adjacent ranges are then merged until the limit is met,
    starting with the gaps whose bounds share the longest prefix.
    """
    for suffix_len in count(2, 3):
        prefix = F.expr(f"left(string({key}), length(string({key})) - {suffix_len})")
        groups = (
            batch.groupBy(prefix)
            .agg(F.min(key), F.max(key))
            .limit(_FINE_RANGES + 1)
            .collect()
        )
        if len(groups) <= _FINE_RANGES:
            break
    ranges = []
    for low, high in sorted(group[1:] for group in groups if group[0] is not None):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: len(commonprefix(list(map(str, gap)))))[
        : MAX_RANGES - 1
    ]
    inner_bounds = [bound for gap in sorted(widest_gaps) for bound in gap]
    key_type = batch.schema[key].dataType.simpleString()
    bounds = [
        f"CAST(string(X'{str(bound).encode().hex()}') AS {key_type})"
        for bound in ([ranges[0][0], *inner_bounds, ranges[-1][1]] if ranges else [])
    ]
    predicates = [
        f"{key} >= {a} AND {key} <= {b}"
        for a, b in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    if any(group[0] is None for group in groups):
        predicates.append(f"{key} IS NULL")
    return " OR ".join(predicates) or "false"
