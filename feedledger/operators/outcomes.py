"""Classify the run outcomes reported by workers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.policy import RUN_TIMEOUT_SECONDS, MAX_STDERR_CHARS

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def is_success() -> Column:
    """Return a predicate matching successes. Requires `outcome` from `label_outcomes`."""
    return F.col("outcome") == "success"


def label_outcomes(outcomes: DataFrame) -> DataFrame:
    """Label each row as a timeout, exception, success or exit, and build its error message."""
    outcome = (
        F.when(F.col("timed_out"), "timeout")
        .when(F.isnotnull("exception_text"), "exception")
        .when(F.col("exit_code") == 0, "success")
        .otherwise("exit")
    )
    exit_error = F.concat(
        F.lit("exit="),
        F.coalesce(F.col("exit_code").cast("string"), F.lit("None")),
        F.lit(" | stderr="),
        F.btrim(F.coalesce("stderr", F.lit("")), F.lit(WHITESPACE)).substr(
            1, MAX_STDERR_CHARS
        ),
    )
    error = (
        F.when(F.col("timed_out"), f"Timed out after {RUN_TIMEOUT_SECONDS}s")
        .when(outcome == "exit", exit_error)
        .otherwise(F.col("exception_text"))
    )
    return outcomes.select(
        "outcome_id",
        "queue_id",
        "finished_at",
        outcome.alias("outcome"),
        error.alias("error"),
    )


def classify_outcomes(outcomes: DataFrame) -> DataFrame:
    """Apply `label_outcomes` and deduplicate redelivered outcomes."""
    return label_outcomes(outcomes).distinct()
