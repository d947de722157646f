"""The numpy and Arrow code that runs inside tasks. It travels with them, so executors need not install the library."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
