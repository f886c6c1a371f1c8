"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its NumPy kernels are pickled by value and shipped
with each task, so executors need the third-party dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
