"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take *documents*, a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as empty. Text is never truncated; task memory scales with the longest text,
  not with the partition size.
* Null ids sort last, and their rows are excluded from training.
* Duplicate rows get identical results. Rows that share only an id each get their own result.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored regardless of name. Filters pass them through unchanged.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
