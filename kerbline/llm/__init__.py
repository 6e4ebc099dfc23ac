"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents (`doc_id`, `text`), pages or vectors. Spark handles partitioning and
shuffling; within a task, NumPy processes Arrow batches in bounded chunks. Intermediate results are written
to tables under `spark.checkpoint.dir`, so losing an executor only requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
