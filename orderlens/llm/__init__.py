"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

The rest of the library does not import this package. See the package's README.md for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
