"""Single-pass approximate aggregations using mergeable sketches. Only sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import clock, lifecycle
from feedledger.operators.staging import valid_rows
from feedledger.schemas import FEED, TASK_DEDUP_KEY

# An HLL sketch with 2^bits registers has a standard error of about 1.04 / sqrt(2^bits).
PUBLICATION_SKETCH_BITS = 14
COMMAND_SKETCH_BITS = 17
# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000
RUNTIME_PERCENTS = (50, 95, 99)


def _approx_distinct_per_period(
    df: DataFrame,
    group_cols: list[str],
    count_col: str,
    sketch_bits: int,
    **value_cols: Column,
) -> DataFrame:
    """Count rows and estimate distinct values per `period`, with a total under period `all`."""
    sketches = df.groupBy(*group_cols, "period").agg(
        F.count("*").alias(count_col),
        *[
            F.hll_sketch_agg(col, sketch_bits).alias(name)
            for name, col in value_cols.items()
        ],
    )
    totals = sketches.groupBy(*group_cols).agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col),
        *[F.hll_union_agg(name).alias(name) for name in value_cols],
    )
    estimates = {
        name: F.least(F.hll_sketch_estimate(name), count_col) for name in value_cols
    }
    per_period = sketches.withColumn("period", F.col("period").cast("string"))
    return per_period.unionByName(totals).withColumns(estimates)


def approx_distinct_publications(feed_rows: DataFrame) -> DataFrame:
    """Estimate distinct polled publications per market and day (standard error about 0.8%)."""
    daily_rows = valid_rows(feed_rows).withColumn(
        "period", F.col("posted_at").cast("date")
    )
    return _approx_distinct_per_period(
        daily_rows,
        ["market_run_id"],
        "n_rows",
        PUBLICATION_SKETCH_BITS,
        approx_publications=F.col("publication_id"),
    )


def approx_distinct_commands(ledger: DataFrame) -> DataFrame:
    """Estimate distinct commands and dedup keys queued per month (standard error about 0.3%)."""
    # Hashing also ensures empty commands are counted; the sketch skips empty strings.
    return _approx_distinct_per_period(
        ledger.withColumn("period", clock.format_month(F.col("queued_at"))),
        [],
        "n_tasks",
        COMMAND_SKETCH_BITS,
        approx_commands=F.xxhash64("sys_string"),
        approx_task_keys=F.xxhash64(*TASK_DEDUP_KEY),
    )


def approx_runtime_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median and tail runtimes of completed tasks for each feed."""
    probabilities = [percent / 100 for percent in RUNTIME_PERCENTS]
    quantiles = F.percentile_approx("secs", probabilities, QUANTILE_ACCURACY)
    return (
        ledger.filter(lifecycle.has_status("done"))
        .select(*FEED, lifecycle.valid_runtime_seconds().cast("double").alias("secs"))
        .filter(F.isnotnull("secs"))
        .groupBy(*FEED)
        .agg(
            F.count("*").alias("n"),
            *[
                quantiles[i].alias(f"p{percent}_secs")
                for i, percent in enumerate(RUNTIME_PERCENTS)
            ],
            F.max("secs").alias("max_secs"),
        )
    )
