"""An additive model: an intercept plus one regularized effect per level of each factor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.plans.joins import lookup_dimension
from feedledger.plans.scratch import materialize, scratch_path, write_with_metrics

Factor = Sequence[str]


def exact_sum(value: Column) -> Column:
    """Sum as decimals so the result does not depend on the order in which partitions are merged."""
    return F.sum(value.cast("decimal(28,9)"))


@dataclass(frozen=True)
class EffectsModel:
    """An intercept (`base`) and, for each factor, a lookup table of the `effect` per level."""

    base: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Levels not seen in training have zero effect."""
        scored = df.withColumn("prediction", F.lit(self.base))
        for factor, effects in self.effects:
            scored = (
                lookup_dimension(scored, effects, factor, "left")
                .withColumn("prediction", F.expr("prediction + coalesce(effect, 0)"))
                .drop("effect")
            )
        return scored


def fit_effects(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    prior_rows: float,
    default: float = 0.0,
) -> EffectsModel:
    """Fit each factor in turn to the residuals of the previous ones.

    The input is read once and aggregated to a count and sum per combination of levels. Effects are
    shrunk towards zero with a pseudo-count of `prior_rows`, keeping rare levels near the intercept.
    Repeating a factor refines its fit. With no non-null targets, the model predicts `default`.
    """
    columns = list(dict.fromkeys(name for factor in factors for name in factor))
    aggregates = F.count("*").alias("n"), exact_sum(target).alias("total")
    cells, metrics = write_with_metrics(
        df.filter(target.isNotNull()).groupBy(*columns).agg(*aggregates),
        scratch_path(df.sparkSession, "cells"),
        {"mean": F.try_divide(F.sum("total").cast("double"), F.sum("n"))},
    )
    model = EffectsModel(default if metrics["mean"] is None else metrics["mean"])
    residual_sum = exact_sum(F.col("total") - F.col("n") * F.col("prediction")).cast(
        "double"
    )
    regularized_effect = residual_sum / (F.sum("n") + prior_rows)
    for factor in factors:
        effects = (
            model.predict(cells)
            .groupBy(*factor)
            .agg(regularized_effect.alias("effect"))
        )
        model = replace(model, effects=(*model.effects, (factor, materialize(effects))))
    return model
