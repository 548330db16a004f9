"""Preparing text corpora for language-model training: duplicates, languages,
quality, private data, mixtures, shards, tokens, chat records and vector search."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside each task, so the
# library has to be installed where jobs are started only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
