"""PySpark jobs that turn atmospheric-column data into training shards, models and submissions.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, and ``models`` the linear algebra that runs on executors. ``plans`` and
``streaming`` compose them into jobs with the signature ``job(spark, data_dir) -> DataFrame``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
