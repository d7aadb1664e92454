"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffling, and numpy kernels do the computation within each task. The kernels
are pickled by value, so executors need the third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
