"""Operators that turn a table of raw documents into training data for language models.

Every operator takes a DataFrame with a ``text`` column, plus ``doc_id`` if it ranks or samples
documents. Unless documented otherwise:

* Each input row, including duplicates, is returned once with the results as additional columns.
* Result columns overwrite input columns of the same name. All other columns pass through unchanged.
* Empty input produces an empty result with the usual schema.
* Texts are never truncated, so each task needs enough memory for the longest one.
"""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which Spark would otherwise pickle by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
