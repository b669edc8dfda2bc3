"""Match URLs against allow and block rules using a sort-merge range join in plain Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that share a prefix
form an interval in sort order. These intervals nest, so a sweep over the sorted endpoints and URLs
can track the active rules on a stack. The first sweep finds the rule hosts that match each URL's
host. The second finds, for each of those hosts, the rule paths that match the URL's path.

Every stack entry is a prefix of the current key, so its length identifies it. The stack is
therefore a bitmask with one bit per length, and push and pop reduce to a running sum. The sum is
computed in evenly sized slices, so neither a hot host nor millions of rules end up in one task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm.expressions import literal_table
from dockledger.operators.ordered import Ordering

_VERDICTS = ("allow", "block")
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sums of this many bits cannot overflow, regardless of the order in which a slice's rows are added.
_BITS_PER_SUM = 30


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a few (verdict, host, path) rules. Read long lists from storage."""
    rows = (
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    )
    return literal_table(spark, rows, "verdict: string, host: string, path: string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows it up to ``?`` or ``#``. A rule (``verdict``, ``host``, ``path``) matches its host and
    all subdomains if its path is a prefix of the URL's. The longest host plus path wins, with ties
    broken by the longer host and then by ``block``. If no rule matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as
    empty. Duplicate rules and rules without a host or a known verdict are ignored. Duplicate pages
    are preserved, including null IDs. Other columns are ignored, and either input may be empty.
    """
    valid_rules = (
        rules.filter(F.col("verdict").isin(*_VERDICTS) & (F.col("host") != ""))
        .groupBy(
            _reversed_host_key(_lowercase_host(F.col("host"))).alias("host_key"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    parsed = pages.select(
        "page_id",
        _lowercase_host(
            F.coalesce(F.regexp_extract("url", _URL_PATTERN, 1), F.lit(""))
        ).alias("host"),
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, 2), F.lit("")).alias("path"),
    )
    rule_hosts = valid_rules.selectExpr("host_key AS key", "'' AS label").distinct()
    host_matches = (
        with_matching_prefixes(
            parsed.withColumn("key", _reversed_host_key(F.col("host"))), rule_hosts
        )
        .select("*", F.posexplode_outer("stack").alias("depth", "around"))
        .withColumn("host_key", F.expr("left(key, around.length)"))
        .selectExpr(*parsed.columns, "host_key", "coalesce(depth, 0) = 0 AS counts")
    )
    # Hosts never contain a slash, so this delimiter prevents key collisions between hosts.
    path_key = F.concat_ws("/", F.coalesce("host_key", F.lit("")), "path")
    rule_paths = valid_rules.select(
        path_key.alias("key"), F.col("verdict").alias("label")
    )
    path_matches = with_matching_prefixes(
        host_matches.withColumn("key", path_key), rule_paths
    ).withColumn("top", F.try_element_at("stack", F.lit(-1)))
    priority = (
        "struct(top.length, length(host_key) - 1 AS host_length, top.label AS verdict)"
    )
    return (
        path_matches.groupBy(*parsed.columns)
        .agg(
            F.expr(f"max({priority}) FILTER (WHERE top IS NOT NULL) AS best"),
            F.expr("count_if(counts) AS copies"),
        )
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select(
            *parsed.columns,
            F.expr(
                "right(host, best.host_length) || left(path, best.length - best.host_length - 2)"
            ).alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the ``length`` and ``label`` of each prefix matching ``key``, shortest first.

    ``prefixes`` must have a unique ``key`` and a low-cardinality ``label``. Only distinct
    (length, label) pairs are collected to the driver. The number of distinct lengths is less than
    the square root of twice the total prefix length.
    """
    prefix_entries = prefixes.withColumn(
        "entry", F.expr("struct(length(key) AS length, label)")
    )
    distinct_entries = sorted(
        tuple(row.entry) for row in prefix_entries.select("entry").distinct().collect()
    )
    entry_array = F.array(
        *(F.struct(F.lit(length), F.lit(label)) for length, label in distinct_entries)
    ).cast("array<struct<length: int, label: string>>")
    # 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with the prefix.
    endpoints = prefix_entries.select(
        (F.array_position(entry_array, F.col("entry")) - 1).cast("int").alias("bit"),
        F.expr("stack(2, binary(key), 1, binary(key) || X'FF', -1) AS (point, step)"),
    )
    probe_points = probes.selectExpr(
        "binary(key) AS point", "xxhash64(*) AS spread", "struct(*) AS probe"
    )
    bitmask_exprs = {
        f"bits_{word_index}": (
            f"CASE WHEN bit DIV {_BITS_PER_SUM} = {word_index} "
            f"THEN step * shiftleft(1L, bit % {_BITS_PER_SUM}) ELSE 0 END"
        )
        for word_index in range(len(distinct_entries) // _BITS_PER_SUM + 1)
    }
    # Endpoints have a null salt (``spread``), so they sort before probes at the same point.
    ordering = Ordering((), ("point", "spread"))
    events = ordering.slice(
        probe_points.unionByName(endpoints, allowMissingColumns=True)
    )
    probe_bitmasks = ordering.running_totals(events, **bitmask_exprs).filter(
        "probe IS NOT NULL"
    )

    def is_bit_set(_: Column, bit: Column) -> Column:
        word = F.array(*bitmask_exprs)[(bit / _BITS_PER_SUM).cast("int")]
        return F.getbit(word, bit % _BITS_PER_SUM) == 1

    return probe_bitmasks.select(
        "probe.*", F.filter(entry_array, is_bit_set).alias("stack")
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``, whose last dot keeps ``www2`` out."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
