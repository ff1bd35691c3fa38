"""How many tasks share a table, so that one task's part stays the same size as the table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A task sorts or groups this many rows of the feed in about 100 MB of memory.
ROWS_PER_TASK = 250_000


def tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Tasks for a shuffle of so many rows: one per ``ROWS_PER_TASK``, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def tasks_for(table: DataFrame) -> int:
    """Tasks for a shuffle of ``table``: one per so many rows, and at least one per core.

    Counting the rows of stored files reads none of their columns.
    """
    return tasks_for_rows(table.sparkSession, table.count())
