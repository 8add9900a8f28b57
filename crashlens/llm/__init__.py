"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own interface over DataFrames; ``queries`` runs
them over a folder of Parquet tables. Nothing else in the library imports this package.

Functions that run inside Python workers are shipped with their tasks, so executors need
only the third-party packages an operator uses, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
