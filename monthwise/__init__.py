"""Monthly labour and market time series on Spark.

``functions`` contains column expressions, ``operators`` the DataFrame transformations built from
them, ``sources`` the readers and writers, and ``plans`` and ``streaming`` the jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
