"""tessera: batch analytics over patent grants, citation graphs, text, logs and ledgers on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators (``tessera.operators``),
column expressions (``tessera.functions``), readers and writers (``tessera.sources``), jobs bound
to named tables (``tessera.plans``) and Structured Streaming jobs (``tessera.streaming``).
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on the workers (pandas UDFs, mapInPandas, applyInPandas) are shipped with the
# job by value, so the package need not be installed on every executor.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
