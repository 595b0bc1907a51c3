"""Preparing text corpora for language-model training: filtering, deduplication,
scoring, decontamination, archiving and mixing of documents.

Every operator takes and returns DataFrames, works on whole texts, treats a NULL text as
empty unless it says otherwise, and ignores columns it does not name.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs that use them, so a
# cluster needs no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
