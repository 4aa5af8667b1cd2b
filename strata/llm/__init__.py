"""Operators that prepare texts, pages and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Executors may not have this package installed: ship its helpers with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
