"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors
and, beside it, the job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code along, so the library need not
# be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
