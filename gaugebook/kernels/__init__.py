"""Small helpers that run in Python workers on bounded-size chunks that Spark has partitioned and shuffled."""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
