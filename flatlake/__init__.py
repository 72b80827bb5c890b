"""Incremental loads and analytics for flat resales and overnight interest rates, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
