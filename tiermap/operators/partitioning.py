"""Repartitioning that scales the number of partitions with the input, to keep task size bounded."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Sorting or grouping this many narrow rows uses about 100 MB of memory per task.
ROWS_PER_TASK = 500_000


def required_task_count(row_count: int) -> int:
    """Return the number of tasks needed for at most `ROWS_PER_TASK` rows per task."""
    return math.ceil(row_count / ROWS_PER_TASK)


def partition_by(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition up to `row_count` rows by `keys`, so that memory per task does not grow with the input.

    By default Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed size,
    which is a poor estimate of memory use. Spark chooses the partition count only if the input fits in one task.
    """
    num_tasks = required_task_count(row_count)
    if num_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
