"""sensorflow: keyed sensor-reading jobs on Apache Spark.

Composable ``DataFrame -> DataFrame`` operators for batch tables and
Structured Streaming: ingestion with quarantine, routing, word counts,
rolling aggregates, time, count and session windows, late-data handling,
stateful alerts, table/SQL views with changelogs, and writers to files,
message topics, key-value hashes, search indexes and databases.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas operators,
# stateful processors) travel by value, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
