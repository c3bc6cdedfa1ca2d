"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its executor-side functions are pickled by value, so it does
not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
