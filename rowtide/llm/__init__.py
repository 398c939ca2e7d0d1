"""Operators that turn raw documents, pages and conversations into training data for language models.

Every operator takes and returns DataFrames. Unless documented otherwise, it returns one row per
input row, including duplicates, and passes all other columns through. Output columns overwrite
input columns of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors need only third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
