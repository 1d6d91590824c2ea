"""Fraud analytics on card transactions, built on Spark DataFrames, SQL and Spark ML."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pandas UDF kernels defined in this package travel with the task by value, so executors
# need no separate installation of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
