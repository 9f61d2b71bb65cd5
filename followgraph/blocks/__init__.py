"""Iterative algorithms for large graphs, implemented as block-sparse matrix-vector products.

Spark partitions and caches the blocks and shuffles messages between them; each task processes its block with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
