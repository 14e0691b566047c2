"""NumPy kernels that run inside Spark tasks, each on one Arrow batch of rows that Spark has grouped.

They are pickled by value, so executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
