"""Preparing text corpora for language-model training: scoring, filtering, de-duplication, mixing and sharding.

Every operator takes and returns DataFrames; ``queries`` applies each one to a
folder of corpus tables (``documents``, ``labels``, ``benchmark``, ``pages``).
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Spark tasks are sent along, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
