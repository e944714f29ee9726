"""A Bronze/Silver/Gold data lake for video-chart observations, built on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` handles storage I/O, and ``plans`` and ``streaming`` compose them
into jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
