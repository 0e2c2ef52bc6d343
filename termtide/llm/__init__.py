"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, null text is
treated as an empty string, extra columns pass through unchanged, and output columns overwrite
existing columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
