"""The numpy arithmetic that tasks apply to their own Arrow batches.

It travels to the executors inside the task, so they need numpy and pyarrow but not this package.
For that reason the modules here import nothing from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
