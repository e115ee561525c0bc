"""Text preprocessing for language model training: extraction, filtering, deduplication, encoding and packing.

Nothing else in matchflow depends on this package. Operators that add columns preserve the other input
columns and overwrite any with a conflicting name; all other operators ignore the columns they do not use.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need matchflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
