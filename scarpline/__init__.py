"""Landslide susceptibility analysis on Spark.

The library turns an event catalog, gridded daily rainfall and terrain rasters into labelled
training points, a random forest and classified risk maps.

``plans``      batch jobs and queries, one module per domain
``streaming``  streaming jobs that update tables incrementally as data arrives
``sources``    input schemas; NetCDF, CSV and GeoJSON I/O; output and scratch paths
``operators``  distributed algorithms shared across domains
``functions``  column expressions for parsing dates and JSON
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
