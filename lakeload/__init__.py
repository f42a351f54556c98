"""lakeload: verified, at-most-once loading of raw JSON files into tables, on Spark.

Subpackages:
  functions  column expressions for keys, URIs and JSON values
  sources    the landing area, the dataset registry, manifests, JSON records
  operators  integrity checks, batches, schema checks, ledger and audit views
  plans      target tables and the load jobs
  streaming  the load jobs as Structured Streaming queries
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python helpers (the few Arrow/pandas functions that run
# in tasks) with the tasks themselves, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
