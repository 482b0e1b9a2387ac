"""Preparation of text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so that these need no
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
