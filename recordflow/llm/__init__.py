"""Prepare text corpora for training language models: extract, filter, deduplicate, mix and pack.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import recordflow

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(recordflow)
