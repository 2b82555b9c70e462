"""Barloom: ingest, clean, aggregate and analyse price bars with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's UDFs by value so they are shipped with each task.
# Executors then need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
