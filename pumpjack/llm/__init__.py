"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
