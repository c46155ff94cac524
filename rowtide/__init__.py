"""Change data capture on Spark: turn a log of inserts, updates and deletes into keyed tables."""

import sys

from pyspark import cloudpickle

from rowtide.layout import ChangeLayout
from rowtide.operators.apply import apply_changes
from rowtide.operators.changes import ApplyMode

__all__ = ["ApplyMode", "ChangeLayout", "apply_changes"]

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
