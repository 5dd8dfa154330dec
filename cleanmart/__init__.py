"""Transform dirty operational data into analysis-ready tables with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so this package doesn't need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
