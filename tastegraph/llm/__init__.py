"""Operators that clean, deduplicate and mix text corpora for training language models.

Functions of this package that run inside Spark tasks travel with the task, so the executors need
numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
