"""Operators that turn a table of documents into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, except ``clustering``, which takes
embeddings. They share these conventions:

* Null text is treated as empty. Texts are never truncated.
* Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Extra columns are ignored, regardless of their names. Functions that filter or rewrite documents
  pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Each operator documents how it handles empty texts, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
