"""Operators for preparing language-model training data on Spark."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
