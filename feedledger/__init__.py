"""Incremental ingestion of a market's publication log, with a ledger of the resulting tasks."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside Spark tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
