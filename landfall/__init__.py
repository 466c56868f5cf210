"""Landfall: ETL, data quality checks and reports for visitor-arrival records on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
