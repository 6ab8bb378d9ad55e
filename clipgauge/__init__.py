"""Spark jobs for video engagement analytics.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations and ``sources``
readers and writers. Built on these, ``plans`` defines analytical queries, ``jobs`` maintains persisted
outputs, ``streaming`` updates results incrementally, and ``recommender`` and ``learning`` train models.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
