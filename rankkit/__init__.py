"""rankkit: recommender building and ranking analytics as Spark DataFrame jobs.

The package turns a raw rating feed into reproducible train/validation/test
splits, fits and tunes popularity and matrix-factorisation recommenders,
scores them with ranking metrics (MAP, precision@k, NDCG@k), and produces the
tables behind error-analysis charts (hit and miss tag words, genre profiles,
principal components, neighbour graphs and maps of learned vectors).

Every operator takes and returns DataFrames and never creates a session.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions inside pickled UDFs, so executors need
    # not have it installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
