"""Collect DataFrame metrics with Spark's Observation API."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class ObservedMetrics:
    """Aggregate metrics collected while Spark computes a DataFrame, without an extra scan."""

    def __init__(self, **aggregates: str):
        self._aggregates = aggregates
        self._observation = Observation()
        self._values: dict | None = None

    def on(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. The first action on the result collects the metrics."""
        metrics = (F.expr(expr).alias(name) for name, expr in self._aggregates.items())
        return df.observe(self._observation, *metrics)

    def __getitem__(self, name: str) -> int:
        """Return a metric, or 0 if it is null (an empty sum). Blocks until the action completes."""
        if self._values is None:
            self._values = self._observation.get
        return self._values[name] or 0
