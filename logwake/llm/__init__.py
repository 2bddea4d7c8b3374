"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty, empty input produces empty output, and texts are processed in full regardless of length.
Operators that return their input rows preserve the other columns, except that output columns
overwrite columns of the same name. Each docstring describes how null and duplicate ids are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
