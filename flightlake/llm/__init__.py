"""LLM training data preparation: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as empty. Text is never truncated.
- Every row is a separate document, even if it is a duplicate or has a null ``doc_id``.
  Where order matters, documents are sorted by ``doc_id`` with nulls last, then by content.
- Empty input produces an empty result with the usual schema.
- Extra columns are allowed, with any name. Operators that pass them through overwrite any whose
  name collides with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
