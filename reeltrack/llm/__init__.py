"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenisation.

Each operator takes and returns DataFrames. ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
