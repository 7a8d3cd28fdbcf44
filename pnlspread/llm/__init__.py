"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames.  Code that runs in Python workers
is shipped with the job, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
