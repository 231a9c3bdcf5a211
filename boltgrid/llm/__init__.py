"""Text corpus preparation for LLM training: filtering, deduplication, formatting, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and Arrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
