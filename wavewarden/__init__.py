"""Anomaly detection over large collections of time series, as Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Python task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
