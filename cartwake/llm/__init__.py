"""LLM training data preparation: text extraction, filtering, deduplication, scoring, mixing and packing.

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
