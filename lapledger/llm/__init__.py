"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Reporting functions read
only the columns they reference, and filtering functions pass all columns through unchanged,
so extra columns are safe regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
