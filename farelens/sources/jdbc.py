"""Reading a time range of a relational table in parallel slices over JDBC.

Spark's ``partitionColumn``/``lowerBound``/``upperBound`` options only set the
slice stride: the first and last slices are open-ended and NULLs land in the
first. To read exactly ``lo <= column < hi``, the range is cut into explicit,
non-overlapping predicates, one per partition, each pushed to the database.
Connection details (URL, user, password, driver) always come from the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def slice_bounds(lo: dt.datetime, hi: dt.datetime, slices: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``slices`` consecutive half-open ranges covering ``[lo, hi)`` without gaps or overlap."""
    if hi <= lo or slices < 1:
        raise ValueError("need lo < hi and at least one slice")
    step = (hi - lo) / slices
    cuts = [lo + step * i for i in range(slices)] + [hi]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def _literal(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value.isoformat(sep=' ')}'"


def range_predicates(column: str, lo: dt.datetime, hi: dt.datetime, slices: int) -> list[str]:
    return [f"{column} >= {_literal(a)} AND {column} < {_literal(b)}"
            for a, b in slice_bounds(lo, hi, slices)]


def read_time_range(spark: SparkSession, url: str, table: str, column: str, lo: dt.datetime,
                    hi: dt.datetime, slices: int, properties: dict[str, str] | None = None,
                    fetchsize: int = 10_000) -> DataFrame:
    """Rows of ``table`` with ``lo <= column < hi``, read by ``slices`` parallel queries.

    Rows whose ``column`` is NULL are excluded; every other row is read by
    exactly one slice.
    """
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, slices),
                           properties=props)


def read_dimension(spark: SparkSession, url: str, table: str,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """A small dimension table (catalogue, companies, associations) read over JDBC.

    The jobs take DataFrames, so a dimension read here joins facts read from
    Parquet in the same plan; the dimension is broadcast after its size check.
    """
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
