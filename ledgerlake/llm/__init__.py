"""Operators that prepare text for language-model training.

Python tasks of these operators carry their own code: the subpackage is
pickled by value, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
