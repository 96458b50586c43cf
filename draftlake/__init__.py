"""Spark jobs for 5v5 draft data: cleaning, statistics, recommendations and win prediction."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value, so executors need NumPy and PyArrow
# but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
