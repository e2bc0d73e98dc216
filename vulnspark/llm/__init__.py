"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. A word is
a run of characters other than ASCII whitespace, and a null text has no words. Operators that add
columns return one row per input row, overwrite existing columns of the same name and preserve all
other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
