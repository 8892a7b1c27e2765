"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame,
plus a thin query that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
