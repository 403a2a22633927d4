"""Operators that turn a raw text corpus into training data for a language model.

The rest of the library does not depend on this package. Its code is pickled by value and shipped
with tasks, so executors need its dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
