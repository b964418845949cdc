"""Preparation of text corpora for language-model training.

One module per operator; each takes DataFrames and returns DataFrames.  Functions that
run in Python workers are shipped with the job, so executors need NumPy, pandas, Arrow
and the named third-party packages, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
