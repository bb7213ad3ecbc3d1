"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Each operator reads only the specified
input columns, so other input columns never collide with its internal column names.
"""

import sys

from pyspark import cloudpickle

from tonewatch.functions import columns
from tonewatch.sources import storage

# Pickle this subpackage and its helpers by value, so executors do not need them installed.
for module in (sys.modules[__name__], columns, storage):
    cloudpickle.register_pickle_by_value(module)
