"""Operators that turn raw documents into training data for language models.

Each operator takes a DataFrame with a ``text`` column, plus ``doc_id`` if it compares documents.
All other columns pass through unless overwritten by an output column of the same name.
``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
