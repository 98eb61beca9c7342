"""``DataFrame -> DataFrame`` building blocks: cleaning, views and reports."""

import sys

from pyspark import cloudpickle

# Executors get the few functions that run in Python with each task, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
