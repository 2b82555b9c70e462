"""Broadcast a bounded-size model to the workers once."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


class SelfContainedBroadcast(Generic[Model]):
    """A broadcast that includes the model's code, so executors do not need this package installed.

    Each worker reuses the deserialized model, including its caches, across tasks.
    """

    def __init__(self, spark: SparkSession, model: Model):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(model)}
        )

    @property
    def value(self) -> Model:
        """This worker's instance of the model, deserialized on first access."""
        payload = self._broadcast.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload["pickled"])
        return payload["model"]
