"""Prepare a text corpus for language model training: filter, deduplicate, score, redact, mix and pack.

Nothing else in cardsieve depends on this package. Its code is pickled by value with each task, so executors need
numpy, pyarrow, regex, xxhash and tiktoken, but not cardsieve.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
