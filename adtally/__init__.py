"""Advertising-log analytics on Apache Spark: file jobs, reports, streams and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
