"""Spark jobs that turn raw logs, quotes, documents and flat files into tables and reports."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so the package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
