"""Preparing training data for language models: operators over documents, pages and vectors."""

import sys

from pyspark import cloudpickle

# Executors get the code with each task, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
