"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and the query that applies it to
a dataset folder's tables. Nothing outside this package imports it.

Functions that run in tasks travel there by value, so executors need the
Python libraries these modules use but not this package itself.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
