"""Movie recommendations on Spark: rating ingestion, matrix factorization, evaluation, serving."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executor-side helpers are serialized with their tasks.
# Executors then need only NumPy and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
