"""Spark SQL expression helpers for operators that run without Python workers."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(array_expr: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan over an array.

    ``combine_template`` is an associative expression with two ``{}`` placeholders. The scan uses
    recursive doubling because appending to an array copies it, which would make a fold quadratic.
    """
    step = combine_template.format("_own", "_totals[_place - shiftleft(1, _round)]")
    return let(
        "_values",
        array_expr,
        f"""aggregate(
            sequence(0, CAST(log2(size(_values) + 1) AS INT)),
            _values,
            (_totals, _round) -> transform(
                _totals, (_own, _place) -> if(_place < shiftleft(1, _round), _own, {step})))""",
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
