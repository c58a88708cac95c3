"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame and returns its rows, including duplicates, with output columns
added. An existing column with the same name as an output is overwritten; all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
