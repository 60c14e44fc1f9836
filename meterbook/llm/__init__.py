"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite
columns of the same name and preserve the rest; operators that return a new table read only the columns
they specify. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
