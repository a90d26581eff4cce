"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text`` column. Operators preserve all other
columns, except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
