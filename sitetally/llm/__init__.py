"""Operators that prepare a text corpus for training language models.

Spark partitions, joins and groups the corpus; NumPy and Arrow process bounded batches inside its tasks.
The task code is pickled by value, so executors need the third-party packages installed but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
