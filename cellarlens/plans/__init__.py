"""Domain jobs: derived tables and the inventory, vendor, product, pricing and exploration analyses."""

import sys

from pyspark import cloudpickle

# The functions that tasks run travel with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
