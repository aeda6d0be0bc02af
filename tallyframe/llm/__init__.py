"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator and the query that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Ship the functions of this subpackage to the Python workers by value, so executors need not have
# the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
