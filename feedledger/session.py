"""SparkSession helpers with defaults tuned for these jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A file stream launches one listing task per new file, which is slow for many small files.
BULK_LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column costs more than planning a small load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **BULK_LISTING,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master comes from `settings` or from `spark-submit`."""
    builder = SparkSession.builder.appName("feedledger")
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but its own temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a `with` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
