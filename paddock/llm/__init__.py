"""Corpus jobs for language-model training data: scanning, scoring, deduplicating and packing text.

Functions that run inside tasks are shipped with them, so executors need no install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
