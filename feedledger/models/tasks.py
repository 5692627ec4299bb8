"""Predict task failure risk and runtime from features known at enqueue time.

Failure rates and runtimes vary by feed, and load on the source varies by hour of day. Both models
train on tasks queued before a cutoff and score the later ones.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.clock import moment
from feedledger.functions.lifecycle import has_status, valid_runtime_seconds
from feedledger.models.effects import fit_effects
from feedledger.schemas import FEED

FACTORS = (FEED, ("queued_hour",), FEED)
# A binary label is much noisier than a log runtime, so it needs stronger regularization.
FAILURE_PRIOR_ROWS = 20
RUNTIME_PRIOR_ROWS = 2


def _predict_after_cutoff(
    tasks: DataFrame, target: Column, cutoff: datetime, prior_rows: float
) -> DataFrame:
    tasks = tasks.withColumn("queued_hour", F.hour("queued_at"))
    is_train = F.col("queued_at") < moment(cutoff)
    model = fit_effects(tasks.filter(is_train), target, FACTORS, prior_rows)
    return model.predict(tasks.filter(~is_train))


def predict_task_failure(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each task's `risk` of failure or retry, with the actual `label` if it finished."""
    failed_or_retried = has_status("failed") | (F.col("attempt_count") > 1)
    label = F.when(has_status("done", "failed"), failed_or_retried.cast("int"))
    labelled = ledger.withColumn("label", label)
    scored = _predict_after_cutoff(labelled, F.col("label"), cutoff, FAILURE_PRIOR_ROWS)
    return scored.selectExpr(
        "queue_id", "label", "least(greatest(prediction, 0D), 1D) AS risk"
    )


def predict_task_runtime(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each task's typical runtime, with the actual runtime if it is done.

    Effects are multiplicative, so the model is fitted on a log scale. This also keeps long-running
    outliers from pulling the prediction away from the median.
    """
    with_runtime = ledger.withColumn(
        "runtime_secs", valid_runtime_seconds().cast("double")
    )
    scored = _predict_after_cutoff(
        with_runtime, F.log1p("runtime_secs"), cutoff, RUNTIME_PRIOR_ROWS
    )
    return scored.selectExpr(
        "queue_id", "runtime_secs", "greatest(expm1(prediction), 0D) AS predicted_secs"
    )
