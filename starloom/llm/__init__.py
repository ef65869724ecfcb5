"""Operators that prepare a text corpus for training a language model: filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
