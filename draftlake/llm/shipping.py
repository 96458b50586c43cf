"""Broadcast a model to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package on the executors.

    Each worker deserializes it once and reuses it across tasks.
    """
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))
