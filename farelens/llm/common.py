"""Helpers shared by the corpus operators: staging, word rules, folds and distributed running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.session import scratch_path

# A word is a run of characters other than ASCII white space.
BLANKS = r"\x20\x09-\x0D"
WORD = f"[^{BLANKS}]+"
HASH_BITS = 31
ROWS_PER_BUCKET = 2_000


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` below the shared checkpoint folder and read them back.

    Cuts the lineage: later jobs restart from these files when an executor is lost.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that never teaches a classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def hash31(*columns: str) -> Column:
    """A repeatable pseudo-random position in [0, 2^31)."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def running_sum(rows: DataFrame, group: str, order: str, ties: list[str], weight: Column,
                name: str, total_rows: int) -> DataFrame:
    """Add ``name``: the summed weight of the rows of the same group that come earlier.

    ``order`` holds values of :func:`hash31`. Each group is cut into ranges of it, so that a
    group with most of the rows is spread over many tasks: the ranges are summed first, and
    each row then adds its place within its range. ``group`` must not be null.
    """
    buckets = max(1, total_rows // ROWS_PER_BUCKET)
    rows = rows.withColumn("_range", F.shiftright(F.col(order) * F.lit(buckets), HASH_BITS)).withColumn("_weight", weight)
    starts = (rows.groupBy(group, "_range").agg(F.sum("_weight").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(
                  Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_sum"))
    within = Window.partitionBy(group, "_range").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts.withColumnRenamed("_start", "_before"), [group, "_range"])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum("_weight").over(within), F.lit(0)))
            .drop("_range", "_weight", "_before"))
