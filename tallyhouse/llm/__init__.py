"""Text preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Documents are DataFrames with a long ``doc_id`` and a string ``text``. Null text is always treated as empty.
Other columns are ignored regardless of their names, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
