"""Broadcast a fitted model to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValueWrapper:
    """Serializes a value with cloudpickle and deserializes to the unwrapped value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class, which executors may be unable to import."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))
