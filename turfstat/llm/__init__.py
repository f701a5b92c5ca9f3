"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames or columns, and the query
that applies it to a stored ``documents`` or ``embeddings`` table.  Code that runs inside
Python tasks travels with the task, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
