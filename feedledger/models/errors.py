"""Cluster differently worded task errors by root cause.

A cause appears as a core message repeated inside longer errors, e.g. with a launcher prefix, a
sweep note or trailing retry output. Each error is reduced to a signature (its set of words), which
is linked to a more frequent signature that it contains. The connected components are the causes.
Each signature links to at most one other, so a wrapper shared by many causes does not merge them.
The number of clusters does not need to be specified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.plans.components import connected_components
from feedledger.plans.joins import lookup_join
from feedledger.plans.keys import first_per_key, last_per_key
from feedledger.plans.scratch import materialize

# Minimum IDF-weighted fraction of a core message's words that a signature must contain.
MIN_CONTAINMENT = 0.8
# Weights are quantized to multiples of this unit so that their sum is order-independent.
_WEIGHT_UNIT = 1e-9

# Boilerplate from error reporting that does not identify the cause: the sweep note, the exit code,
# the class name of an exception with a message, escaped line breaks, and hexadecimal ids.
_WRAPPER_PATTERNS = (
    r"Recovered by stuck-job sweep at [^(]*\([^)]*\)\. Prior error: ",
    r"exit=\S+ \| stderr=",
    r"\b\w+(?:Error|Exception)\((?=.?\w)",
    r"\\[nrt]",
    r"\b(?=\p{XDigit}*\d)\p{XDigit}{4,}\b",
)


def _tokenize_error(error: Column) -> Column:
    """Return the error's sorted distinct words, without boilerplate, numbers or punctuation."""
    message = F.lower(F.regexp_replace(error, "|".join(_WRAPPER_PATTERNS), " "))
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(message, F.lit(r"[\p{L}\p{M}]+"), 0))
    )


def cluster_task_errors(ledger: DataFrame) -> DataFrame:
    """Return each task that has an error, labelled with its cause.

    `cause` is a sample error with the cluster's most frequent signature, `cause_id` is the lowest
    `queue_id` with that signature, and `cause_size` is the number of tasks in the cluster.
    """
    errors = materialize(
        ledger.filter(F.isnotnull("last_error")).select(
            "queue_id",
            "status",
            "last_error",
            _tokenize_error(F.col("last_error")).alias("words"),
        )
    )
    signatures = materialize(
        first_per_key(
            errors.drop("status"), ["words"], ["queue_id"], n_tasks=F.count("*")
        )
        .withColumnRenamed("queue_id", "node")
        .withColumn(
            "standing", F.expr("struct(n_tasks, -size(words) AS brevity, -node AS age)")
        )
    )
    clustered = signatures.join(
        connected_components(_link_to_core_messages(signatures)), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    causes = last_per_key(
        clustered.selectExpr(
            "component", "standing", "node AS cause_id", "last_error AS cause"
        ),
        ["component"],
        ["standing"],
        cause_size=F.sum("standing.n_tasks"),
    ).drop("standing")
    labels = materialize(
        lookup_join(clustered.select("words", "component"), causes, ["component"])
    )
    return lookup_join(errors, labels, ["words"]).select(
        "queue_id", "status", "last_error", "cause_id", "cause", "cause_size"
    )


def _link_to_core_messages(signatures: DataFrame) -> DataFrame:
    """Link each signature to the core message with the highest containment score, if any.

    Each word yields one candidate: the most frequent signature containing it. Comparisons are thus
    linear in the total word count instead of all-pairs. Each comparison explodes the core's words,
    so a long error is not duplicated for each of its many candidates.
    """
    tokens = signatures.select("node", "standing", F.explode("words").alias("word"))
    idf = F.log1p(signatures.agg(F.sum("n_tasks")).scalar() / F.col("n_tasks"))
    vocabulary = materialize(
        tokens.groupBy("word")
        .agg(
            F.max_by("node", "standing").alias("core"),
            F.sum("standing.n_tasks").alias("n_tasks"),
        )
        .select("word", "core", F.ceil(idf / _WEIGHT_UNIT).alias("weight"))
    )
    weighted_tokens = materialize(lookup_join(tokens, vocabulary, ["word"]))
    # Each collected list is bounded by the number of words in a single error.
    cores = materialize(
        weighted_tokens.selectExpr("node AS core", "standing", "word", "weight")
        .groupBy("core", "standing")
        .agg(
            F.collect_list(F.struct("word", "weight")).alias("core_words"),
            F.sum("weight").alias("core_weight"),
        )
    )
    candidate_pairs = (
        weighted_tokens.filter("core <> node").select("node", "core").distinct()
    )
    pair_columns = ["node", "core", "standing", "core_weight"]
    return (
        lookup_join(candidate_pairs, cores, ["core"])
        .select(*pair_columns, F.inline("core_words"))
        .join(weighted_tokens.select("node", "word"), ["node", "word"], "left_semi")
        .groupBy(*pair_columns)
        .agg((F.sum("weight") / F.col("core_weight")).alias("contained"))
        .filter(F.col("contained") >= MIN_CONTAINMENT)
        .groupBy("node")
        .agg(F.max_by("core", F.struct("contained", "standing")).alias("core"))
    )
