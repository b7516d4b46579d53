"""Market price time series on Spark: ingestion, candles, metrics, checks and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that the few NumPy helpers used in tasks are serialized with them
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
