"""Operators that turn a crawled text corpus into training data. Nothing else in wishlake depends on them.

All document operators follow these rules, and each documents any additional ones:

- They take a DataFrame with a ``text`` column. Those that compare or rank documents also need an integer ``doc_id``.
- They return one row per input row, including duplicates, with result columns added. An input column with the same
  name as a result column is overwritten; all others pass through, regardless of name, type or nulls.
- Null text is treated as an empty string. Text is always processed in full, regardless of length.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages but not wishlake itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
