"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables of a
data folder.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
