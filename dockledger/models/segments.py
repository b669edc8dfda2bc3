"""K-means segmentation of products by sales and delivery metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.amounts import safe_divide
from dockledger.operators.totals import order_totals
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize

NUM_SEGMENTS = 5
MIN_ORDERS = 5

_FEATURES = {
    "volume": "ln(order_rows)",
    "takings": "log1p(greatest(total_revenue, 0))",
    "discounting": "avg_discount",
    "lateness": "late_rate",
}

Point = tuple[float, ...]


def _standardise_features(products: DataFrame) -> DataFrame:
    """Add feature columns scaled to zero mean and unit variance. Constant features become 0."""
    stats = products.selectExpr(
        *(
            f"array(avg({expr}), IF(max({expr}) > min({expr}), stddev_pop({expr}), NULL))"
            for expr in _FEATURES.values()
        )
    ).first()
    return products.withColumns(
        {
            name: (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
            for (name, expr), (mean, stddev) in zip(
                _FEATURES.items(), stats, strict=True
            )
        }
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        terms = (
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(_FEATURES, centroid, strict=True)
        )
        candidates.append(
            f"struct({' + '.join(terms)} AS distance, {segment} AS segment)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Drop empty clusters and reseed at the points farthest from their nearest centroid."""
    while True:
        nonempty_clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", *_FEATURES)).alias("farthest"))
            .collect()
        )
        centroids = sorted(centroids[row.segment] for row in nonempty_clusters)
        distance, *farthest = max(row.farthest for row in nonempty_clusters)
        if len(centroids) == num_segments or distance == 0:
            return centroids
        centroids.append(tuple(farthest))


def segment_products(
    orders: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 7
) -> DataFrame:
    """Assign each product with enough orders a ``segment``, numbered by increasing order volume."""
    products = materialize(
        order_totals(orders.filter("product_id IS NOT NULL"), "product_id")
        .filter(F.col("order_rows") >= MIN_ORDERS)
        .select(
            "product_id",
            "order_rows",
            "total_revenue",
            safe_divide("discounts", "order_rows").alias("avg_discount"),
            safe_divide("late_orders", "order_rows").alias("late_rate"),
        )
    )
    if products.isEmpty():
        return products.withColumn("segment", F.lit(0))
    points = _standardise_features(products)
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(points)
    # The block solver fails when there are fewer distinct points than segments. maxIter is
    # effectively unlimited, so fitting stops only on convergence.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=2**31 - 1, tol=0.02, solver="row"
    ).fit(vectors)
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    nearest = _nearest_centroid(_reseed_empty_clusters(points, centroids, num_segments))
    return points.select(*products.columns, nearest["segment"].alias("segment"))


@query
def product_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products into five segments by order count, revenue, discount and late rate."""
    return segment_products(Feeds(spark, folder).orders())
