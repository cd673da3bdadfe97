"""Broadcast this package's objects to executors that don't have the package installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast `value` along with its class definitions. The caller must limit its size."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
