"""Spark jobs for fall detection from body-worn motion sensors."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that executors need NumPy and PyArrow but not tiltwise itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
