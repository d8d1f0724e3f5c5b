"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``queries`` applies them to the corpus tables. Nothing
else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
