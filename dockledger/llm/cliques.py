"""Avoid all-pairs comparison within large groups of near-duplicate vectors.

Two vectors within half the threshold angle of the same centroid are guaranteed to be neighbours.
Each skewed bucket is searched for such a *clique*. Its edge counts follow from its size, and its
members are compared only with vectors outside it, so the work is linear in the size of the group
rather than quadratic.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.expressions import let
from dockledger.operators.lookup import lookup_join
from dockledger.storage.scratch import Store

# Prevents floating-point error from admitting a vector just outside the threshold.
_SAFETY_MARGIN = 1e-9


def find_cliques(
    skewed: DataFrame, vectors: DataFrame, min_cosine: float, store: Store
) -> DataFrame:
    """Return each member's ``node``, ``clique`` (lowest node) and in-clique ``neighbours`` count.

    ``skewed`` has the ``node``, ``bucket`` and ``parts`` of each assignment to a skewed bucket.
    Each vector is tested against the centroid of its largest bucket.
    """
    primary_buckets = skewed.groupBy("node").agg(
        F.expr("max(struct(parts, bucket)).bucket AS home")
    )
    candidates = store(
        vectors.join(primary_buckets, "node").selectExpr(
            "node", "copies", "home", f"{_l2_normalise_sql('embedding')} AS unit"
        )
    )
    centroids = (
        candidates.select("home", F.posexplode("unit"))
        .groupBy("home", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("home")
        .agg(F.expr("sort_array(collect_list(struct(pos, total))).total AS total"))
        .selectExpr("home", f"to_json({_l2_normalise_sql('total')}) AS centre")
    )
    cosine_sql = _array_sum_sql(
        "zip_with(unit, from_json(centre, 'array<double>'), (x, y) -> x * y)"
    )
    members = lookup_join(
        candidates, store(centroids), "home", "inner", spread_by="node"
    ).filter(F.expr(cosine_sql) >= math.cos(math.acos(min_cosine) / 2) + _SAFETY_MARGIN)
    clique_sizes = members.groupBy("home").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("size")
    )
    return store(
        lookup_join(
            members, store(clique_sizes), "home", "inner", spread_by="node"
        ).selectExpr("node", "clique", "size - copies AS neighbours")
    )


def reassign_parts_by_clique(
    skewed: DataFrame, cliques: DataFrame, rows_per_part: int, store: Store
) -> DataFrame:
    """Re-salt skewed buckets to skip comparisons within each bucket's largest clique.

    Rows outside the clique get the first parts and are compared with all ``parts``. Clique members
    get the remaining parts, and their ``parts`` value counts only the non-clique parts.
    """
    assignments = skewed.select("node", "bucket").join(
        cliques.select("node", "clique"), "node", "left"
    )
    largest_sql = "max(struct(IF(clique IS NULL, 0, count) AS size, clique))"
    part_counts = (
        assignments.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr(f"{largest_sql}.clique AS largest"),
            F.expr(f"int(ceil({largest_sql}.size / {rows_per_part})) AS inside"),
            F.expr(
                f"int(ceil((sum(count) - {largest_sql}.size) / {rows_per_part})) AS outside"
            ),
        )
    )
    salt = "hash(bucket, node)"
    return (
        lookup_join(
            assignments, store(part_counts), "bucket", "inner", spread_by="node"
        )
        .selectExpr(
            "node",
            "bucket",
            f"IF(clique = largest, outside + pmod({salt}, inside), pmod({salt}, outside)) AS part",
            "IF(clique = largest, outside, outside + inside) AS parts",
        )
        .filter("parts > 0")
    )


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"


def _l2_normalise_sql(vector: str) -> str:
    norm = f"sqrt({_array_sum_sql(f'transform({vector}, x -> double(x) * x)')})"
    return let("norm", norm, f"transform({vector}, x -> try_divide(double(x), norm))")
