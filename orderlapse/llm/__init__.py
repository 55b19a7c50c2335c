"""Operators for preparing LLM training data from raw text, pages and vectors.

Nothing else in the library depends on this package. Operators take and return DataFrames.
Multi-step operators checkpoint each step to the shared directory set by ``spark.checkpoint.dir``,
so they run partly eagerly and tolerate executor loss. Most operators read their input more than
once, so the input must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value in task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
