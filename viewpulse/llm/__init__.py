"""Operators for preparing large text corpora and embeddings for model training.

Functions that run in tasks travel with the job, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
