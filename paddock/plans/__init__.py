"""The jobs: silver and gold layers, serving views, analytics, calendar, charts and the pipeline.

Functions that run inside tasks are shipped with them, so executors need no install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
