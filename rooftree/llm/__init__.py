"""Text corpus preparation for LLM training: scanning, filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Pickle the numpy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
