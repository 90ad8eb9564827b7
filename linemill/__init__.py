"""linemill: batch and streaming analytics of text lines, delimited logs and file trees on Spark."""

import sys

__version__ = "0.1.0"

# Ship this package's Python functions (pandas UDFs, mapInPandas bodies) to the
# executors by value, so workers need not have the package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:
    pass
