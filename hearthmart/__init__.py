"""House-price and retail-return analytics on Spark: profile, prepare, report, model and stream."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used inside tasks are serialized with the task. Executors
# need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
