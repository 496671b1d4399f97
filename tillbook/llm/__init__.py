"""Corpus preparation for language-model training: deduplication, filters, mixing and packing.

Functions that run in Python workers are sent to them by value, so a job needs
this package on the machine that starts it only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
