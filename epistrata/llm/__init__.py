"""Preparation of language-model training text: cleaning, deduplication, scoring and encoding.

Each module holds one operator over DataFrames and the job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code along, so that executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
