"""Broadcast a Python object to the workers, enforcing a size limit."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

MAX_SHARED_BYTES = 128 * 2**20


@dataclass(frozen=True)
class _PickledObject:
    """A wrapper that unpickles to the object serialized in ``data``."""

    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast ``value`` with its class definition, which a plain broadcast would have to import.

    Each worker deserializes the value once and caches it across tasks.
    """
    data = cloudpickle.dumps(value)
    if len(data) > MAX_SHARED_BYTES:
        raise ValueError(f"{len(data):,} bytes are too many for every worker to hold")
    return spark.sparkContext.broadcast(_PickledObject(data))
