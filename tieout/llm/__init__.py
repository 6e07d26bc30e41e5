"""Prepare a text corpus for language model training: filter, deduplicate, mix, format and tokenize it.

Each operator is a module of DataFrame functions, and `queries` applies all of them to one corpus. Operators that add
columns overwrite any input column of the same name and preserve all other columns, regardless of their names.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so it ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
