"""hiercast: hierarchical sales forecasting and forecast reconciliation on Spark.

Every operator takes and returns long-format DataFrames keyed by date (or hour)
and series label, so the work is ordinary Spark joins, aggregations and windows
that scale with the cluster.
"""

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (grouped-map
# learners, small solves) are pickled by value, so executors need no install.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
