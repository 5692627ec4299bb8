"""Approximate aggregations and ML queries, which have no exact expected result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedledger.models import errors, tasks, volume
from feedledger.operators import estimates
from feedledger.queries.export import read, read_tables
from feedledger.schemas import FEED_ROWS, PUBLICATIONS, REPORT_XREF, TASK_LEDGER

# Default train/test cutoffs: models train on earlier data and are evaluated on later data.
TRAINING_CUTOFF = datetime(2023, 12, 1)
FORECAST_START = date(2024, 1, 1)


def approx_distinct_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of delivered publications, per market and day and overall."""
    return estimates.approx_distinct_publications(read(spark, data_dir, FEED_ROWS))


def approx_distinct_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of queued commands, per month and overall."""
    return estimates.approx_distinct_commands(read(spark, data_dir, TASK_LEDGER))


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail runtimes per feed, for comparison with the timeout."""
    return estimates.approx_runtime_quantiles(read(spark, data_dir, TASK_LEDGER))


def predict_task_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a retry or failure for each task after the training cutoff."""
    return tasks.predict_task_failure(read(spark, data_dir, TASK_LEDGER), cutoff)


def predict_task_runtime(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the runtime of each task after the training cutoff."""
    return tasks.predict_task_runtime(read(spark, data_dir, TASK_LEDGER), cutoff)


def forecast_publication_volume(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast daily publication counts per market over a four-week horizon."""
    facts_df, dimension_df = read_tables(spark, data_dir, PUBLICATIONS, REPORT_XREF)
    return volume.forecast_publication_volume(facts_df, dimension_df, first_day)


def cluster_task_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each task that has an error to a cluster of similar errors."""
    return errors.cluster_task_errors(read(spark, data_dir, TASK_LEDGER))
