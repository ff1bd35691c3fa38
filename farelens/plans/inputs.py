"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.dimensions import route_hierarchy as hierarchy_of
from ..sources import tables


def route_hierarchy(spark: SparkSession, tables_dir: str, with_trunk: bool = True) -> DataFrame:
    """Route -> company -> association rows (gre_nombre, eot[, troncal], ruta_hex)."""
    return hierarchy_of(tables.read_catalogue(spark, tables_dir),
                        tables.read_companies(spark, tables_dir),
                        tables.read_associations(spark, tables_dir), with_trunk=with_trunk)
