"""Broadcast instances of classes defined in this package."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class BroadcastObject(Generic[T]):
    """A broadcast object serialized with its class definition, since executors may not have this package installed.

    Each Python worker deserializes it once and reuses it, including any cached state, across tasks.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]
