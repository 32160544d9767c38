"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its code is pickled by value, so executors need NumPy and PyArrow
(plus ``tokenizers`` for packing) but do not need the library itself installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
