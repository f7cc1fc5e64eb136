"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run on workers travel with their code, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
