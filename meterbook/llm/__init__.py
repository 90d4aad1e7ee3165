"""Operators that prepare language model training data from a text corpus.

They take DataFrames with a bigint ``doc_id`` and a string ``text``. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
