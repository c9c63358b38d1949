"""Text preparation for language-model training: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library depends on this subpackage. Its functions are pickled by value and shipped with
their tasks, so executors need only the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
