"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Executors get this package's functions with each task, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
