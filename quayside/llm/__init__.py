"""Preparation of large text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors,
and the query that applies it to its whole table. Functions that run in Python
workers are shipped by value, so executors need numpy, pandas, pyarrow and the
tokenizer helpers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
