"""Forecast daily publication volume per market."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.models.effects import exact_sum
from feedledger.operators.staging import join_dimension

# Exponential decay factors per week. The level adapts faster than the day-of-week seasonality.
LEVEL_DECAY = 0.7
SHAPE_DECAY = 0.95
# Pseudo-count spread evenly over the week to stabilize the seasonality of low-volume markets.
SHAPE_PRIOR = 70


def forecast_publication_volume(
    facts: DataFrame, dimension: DataFrame, first_day: date, n_days: int = 28
) -> DataFrame:
    """Return `forecast` and `actual` counts per market and day, fitted on days before `first_day`.

    The forecast is a smoothed weekly total times the weekday's smoothed share of it. Both are
    weighted sums over the daily counts, so days without publications need no zero-filling.
    """
    day, count = F.col("day"), F.col("count")
    publications = facts.select(
        "xref_id", F.col("publication_date").cast("date").alias("day")
    )
    last_day = first_day + timedelta(days=n_days - 1)
    daily_counts = (
        join_dimension(publications.filter(day <= last_day), dimension, "market_run_id")
        .groupBy("market_run_id", "day")
        .count()
    )
    weeks_ago = F.floor((F.datediff(F.lit(first_day), day) - 1) / 7)

    def decayed_sum(decay: float, condition: Column | None = None) -> Column:
        value = count * F.pow(decay, weeks_ago)
        return exact_sum(
            value if condition is None else F.when(condition, value).otherwise(0)
        ).cast("double")

    total_weight = (1 - F.pow(LEVEL_DECAY, F.max(weeks_ago) + 1)) / (1 - LEVEL_DECAY)
    weekday_shares = [
        (decayed_sum(SHAPE_DECAY, F.weekday(day) == weekday) + SHAPE_PRIOR / 7)
        / (decayed_sum(SHAPE_DECAY) + SHAPE_PRIOR)
        for weekday in range(7)
    ]
    weekly_level = decayed_sum(LEVEL_DECAY) / total_weight
    horizon = F.sequence(F.lit(first_day), F.lit(last_day))
    return (
        daily_counts.filter(day < first_day)
        .groupBy("market_run_id")
        .agg(weekly_level.alias("weekly"), F.array(*weekday_shares).alias("shares"))
        .withColumn("day", F.explode(horizon))
        .join(daily_counts.filter(day >= first_day), ["market_run_id", "day"], "left")
        .select(
            "market_run_id",
            day.alias("pub_day"),
            F.coalesce(count, F.lit(0)).alias("actual"),
            (F.col("weekly") * F.get("shares", F.weekday(day))).alias("forecast"),
        )
    )
