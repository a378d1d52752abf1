"""Corpus preparation for language models: search, tokenising, deduplication, filtering and mixing.

Each operator takes and returns DataFrames. The jobs in ``jobs`` apply the
operators to the corpus tables (``documents``, ``embeddings``, ``pages``,
``labels``) of a data folder. Code that runs inside tasks is shipped with
them, so executors need the listed third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
