"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to a directory of
tables. A *document* is a row with ``doc_id`` and ``text``. Unless otherwise documented:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- When input columns are preserved, an output column overwrites any input column with the same name.
  All other columns pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
