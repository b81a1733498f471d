"""Operators for preparing training text at scale: filtering, deduplication, tokenizing, scoring.

Tasks get the functions of this package by value, so executors need only what it imports.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
