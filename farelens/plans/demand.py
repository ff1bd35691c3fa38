"""Jobs on how demand develops, for planning lines, frequencies and fares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import demand
from ..sources import tables

# The complete Monday-based weeks of the history.
FIRST_WEEK, WEEKS = dt.date(2023, 1, 2), 78


def route_demand_shifts(spark: SparkSession, tables_dir: str, first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Weeks in which a route's demand moved to a new level, to date the effect of fares and diversions."""
    return demand.demand_shifts(tables.read_transactions(spark, tables_dir), first_week, weeks)


def rolling_route_riders(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """How many people a route serves: distinct cards in the days up to every date."""
    return demand.rolling_riders(tables.read_transactions(spark, tables_dir), days)


def card_travel_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of routes that many cards ride within a day, to plan direct lines and combined fares."""
    return demand.travel_patterns(tables.read_transactions(spark, tables_dir))


ROLLING_ROUTE_RIDERS_SQL = """
WITH taps AS (SELECT DISTINCT upper(idrutaestacion) AS r, fechahoraevento::DATE AS d, serialmediopago AS card
              FROM c_transacciones WHERE tipoevento = 4 AND card IS NOT NULL),
days AS (SELECT DISTINCT fechahoraevento::DATE AS fecha FROM c_transacciones)
SELECT r AS idrutaestacion, fecha, count(DISTINCT card) AS tarjetas
FROM taps JOIN days ON fecha BETWEEN d AND d + 29 GROUP BY r, fecha
"""
