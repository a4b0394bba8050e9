"""Spark jobs that turn the raw logs of drying experiments into labelled tables."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors don't need rigline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
