"""Predict at order time whether a delivery will be late and how long it will take.

Both models are linear in supplier, warehouse, month of the year and order size. Feature hashing
keeps the model size fixed, and null or unseen categories contribute nothing. Orders with identical
features are pre-aggregated into weighted rows, and the optimizer iterates over those only.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.quantiles import quantized_quantiles
from dockledger.operators.lookup import lookup_join
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize, create_scratch_dir

# Orders before this date are used for training; the rest are scored.
CUTOFF = date(2024, 7, 1)

# Target fraction of orders delivered within ``safe_days``.
SAFE_QUANTILE = 0.9

# Quantities and deviations from the supplier's median delay are clipped at this quantile of the
# training data, so that data entry errors do not distort the fit.
CLIP_QUANTILE = 0.99

_FEATURE_COLUMNS = ("supplier", "warehouse", "season", "size")
_NUM_HASH_FEATURES = 2**16

# maxIter is effectively unlimited, so fitting stops only on convergence.
_FIT_PARAMS = {
    "weightCol": "orders",
    "standardization": False,
    "maxIter": 2**31 - 1,
    "tol": 1e-4,
}


def _split_by_cutoff(orders: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split orders that have a promised delivery time into training and test sets.

    Training orders precede ``cutoff`` and have a known delivery variance. Test orders are dated on
    or after ``cutoff``.
    """
    df = materialize(
        orders.dropna(subset=["order_date", "promised_delivery_days"]).selectExpr(
            "row_id",
            "order_id",
            "promised_delivery_days",
            "actual_delivery_days",
            "delivery_variance",
            "is_late",
            "supplier",
            "warehouse",
            "string(order_month) AS season",
            "sqrt(greatest(quantity, 0)) AS size",
            f"order_date < DATE '{cutoff}' AS is_past",
        )
    )
    size_cap = quantized_quantiles(F.col("size"), CLIP_QUANTILE, step=0.01)
    scale = df.filter("is_past").agg(size_cap).first()[0] or 1.0
    # Bucket quantity into 11 bins, finer for small orders, with a typical order near 0.
    df = df.withColumn(
        "size", F.rint(10 * F.least(F.col("size") / scale, F.lit(1))) / 10 - 0.5
    )
    return df.filter("is_past AND delivery_variance IS NOT NULL"), df.filter(
        "NOT is_past"
    )


def _with_clipped_delay(train_df: DataFrame) -> DataFrame:
    """Add ``delay``: the delivery variance, clipped to a range around the supplier's median."""
    keyed = train_df.withColumn("peers", F.xxhash64("supplier"))
    median = quantized_quantiles(F.col("delivery_variance"), 0.5, step=1).alias("usual")
    with_medians = lookup_join(
        keyed, materialize(keyed.groupBy("peers").agg(median)), "peers"
    )
    deviation = F.expr("delivery_variance - usual")
    clip_limit = with_medians.agg(
        quantized_quantiles(F.abs(deviation), CLIP_QUANTILE, step=1)
    ).first()[0]
    clipped_deviation = F.least(
        F.greatest(deviation, F.lit(-clip_limit)), F.lit(clip_limit)
    )
    return with_medians.withColumn("delay", F.col("usual") + clipped_deviation)


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(df)


def predict_late_probabilities(orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict ``late_probability`` for orders dated on or after ``cutoff``."""
    train_df, test_df = _split_by_cutoff(orders, cutoff)
    train_count, late_rate = train_df.agg(F.count("*"), F.avg("is_late")).first()
    if late_rate in (None, 0, 1):
        scored = test_df.withColumn(
            "late_probability", F.lit(0.5 if late_rate is None else late_rate)
        )
    else:
        weighted_df = train_df.groupBy(*_FEATURE_COLUMNS, "is_late").agg(
            F.expr("count(*) AS orders")
        )
        regression = LogisticRegression(
            labelCol="is_late", regParam=1 / train_count, **_FIT_PARAMS
        )
        # A newly fitted model serializes its session into every task, which fails once the session
        # has used observations. Save and reload the model so that it holds only its coefficients.
        path = f"{create_scratch_dir(orders.sparkSession, 'model')}/late"
        regression.fit(_with_features(weighted_df)).save(path)
        model = LogisticRegressionModel.load(path)
        scored = model.transform(_with_features(test_df)).withColumn(
            "late_probability", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("row_id", "order_id", "is_late", "late_probability")


@query
def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest late delivery probabilities against actual outcomes from July 2024 onwards."""
    return predict_late_probabilities(
        Feeds(spark, folder).orders().dropna(subset="delivery_variance")
    )


def predict_delivery_days(orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Estimate ``predicted_days`` and ``safe_days`` for orders dated on or after ``cutoff``.

    The regression predicts the mean delay. Because delays are skewed, the median training residual
    is added for ``predicted_days`` and the ``SAFE_QUANTILE`` residual for ``safe_days``.
    """
    train_df, test_df = _split_by_cutoff(orders, cutoff)
    median_residual = upper_residual = 0.0
    if train_count := train_df.count():
        weighted_df = (
            _with_clipped_delay(train_df)
            .groupBy(*_FEATURE_COLUMNS)
            .agg(F.expr("count(*) AS orders"), F.expr("avg(delay) AS delay"))
        )
        regression = LinearRegression(
            labelCol="delay", regParam=5 / train_count, **_FIT_PARAMS
        )
        model = regression.fit(_with_features(weighted_df))
        residuals = F.expr("delivery_variance - prediction")
        quantiles = quantized_quantiles(residuals, [0.5, SAFE_QUANTILE], step=0.05)
        median_residual, upper_residual = (
            model.transform(_with_features(train_df)).agg(quantiles).first()[0]
        )
        scored = model.transform(_with_features(test_df))
    else:
        scored = test_df.withColumn("prediction", F.lit(0.0))
    expected_days = F.expr("promised_delivery_days + prediction")
    return scored.select(
        "row_id",
        "order_id",
        "promised_delivery_days",
        "actual_delivery_days",
        F.greatest(expected_days + median_residual, F.lit(0.0)).alias("predicted_days"),
        F.greatest(expected_days + upper_residual, F.lit(0.0)).alias("safe_days"),
    )


@query
def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest expected and conservative delivery times on orders from July 2024 onwards."""
    return predict_delivery_days(
        Feeds(spark, folder).orders().dropna(subset="delivery_variance")
    )
