"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and token files.

Nothing else in Tidemark depends on this package. Code that runs inside tasks is pickled by value, so executors need
NumPy, PyArrow, xxhash and tokenizers but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
