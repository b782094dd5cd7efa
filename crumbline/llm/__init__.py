"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Executors get this code with each job and need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
