"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Null text is treated as an empty string. IDs are passed through unchanged and may be null or duplicated: each input
row produces one output row. All other columns are ignored, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy, Arrow and the tokenizer libraries, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
