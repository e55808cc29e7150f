"""Preparation of text corpora and embeddings for language-model training."""

import sys

from pyspark import cloudpickle

# The functions that tasks run travel with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
