"""Detection of hot keys, which have too many rows for a single task.

Sampling only affects partitioning. Results never depend on which rows are sampled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Session config key: inputs with fewer rows than this skip hot key detection.
MIN_SKEWED_ROWS = "spark.feedledger.minSkewedRows"
DEFAULT_MIN_SKEWED_ROWS = 10_000

SAMPLES_PER_TASK = 16
MAX_SAMPLES = 100_000
# Use more than FEW_TASKS tasks only if each still gets at least MIN_ROWS_PER_TASK rows.
FEW_TASKS = 8
MIN_ROWS_PER_TASK = 50_000


def min_skewed_rows(spark: SparkSession) -> int:
    """Return the row count below which an input is too small for skew to matter."""
    return int(spark.conf.get(MIN_SKEWED_ROWS, str(DEFAULT_MIN_SKEWED_ROWS)))


def draw_sample(
    rows: DataFrame,
    value: Column,
    *extra_columns: Column,
    min_rows: int,
    n_rows: int | None = None,
) -> list[Row]:
    """Collect a uniform sample of `value` and `extra_columns`, sorted ascending by `value`.

    The sample size scales with the task count rather than the row count. The sample is empty if
    the input has fewer than `min_rows` rows. Triggers a count unless `n_rows` is given.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows < min_rows:
        return []
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_partitions, max(FEW_TASKS, n_rows // MIN_ROWS_PER_TASK))
    sample_size = min(SAMPLES_PER_TASK * n_tasks, MAX_SAMPLES)
    sample_df = rows.sample(sample_size / max(n_rows, sample_size), seed=0)
    return (
        sample_df.select(value, *extra_columns)
        .orderBy(1)
        .limit(2 * sample_size)
        .collect()
    )


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: colliding keys are just split together."""
    return F.expr(_hash_sql(key))


def find_hot_key_hashes(sampled_hashes: Iterable[int]) -> dict[int, int]:
    """Return the sample count of each `key_hash` value frequent enough to fill a whole task."""
    return {
        value: n
        for value, n in Counter(sampled_hashes).items()
        if n >= SAMPLES_PER_TASK
    }


def has_hash_in(key: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate matching rows whose `key_hash` is in `hashes`."""
    return F.expr(f"{_hash_sql(key)} IN ({', '.join(f'{value}L' for value in hashes)})")


def _hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in key)})" if key else "0L"
