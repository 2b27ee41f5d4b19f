"""Text preparation for LLM training: extraction, filtering, deduplication, search, mixing and formatting.

Task code in this package is pickled by value, so executors need its dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
