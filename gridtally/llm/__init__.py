"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Operators read only the columns listed in their docstrings, so other columns never collide with
computed ones. ``jobs`` applies the operators to stored tables. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
