"""Network and planning analytics: shared fleets, demand forecast, device anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import add_months, month_start, restrict_event_days, ts_literal
from ..functions.predicates import operating_event
from ..operators.anomalies import flag_device_days
from ..operators.forecast import weekday_mean_forecast
from ..operators.graph import route_components
from ..sources import tables
from .defaults import REPORT_DATE


def route_fleet_components(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Groups of routes sharing buses in the month before ``as_of``.

    Routes are linked when one device operated both during the month; each
    route gets the smallest code of its connected component and the
    component's size.
    """
    end = month_start(as_of)
    ts = F.col("fechahoraevento")
    taps = restrict_event_days(tables.read_transactions(spark, tables_dir), add_months(end, -1),
                               end - dt.timedelta(days=1))
    edges = (taps
             .where(operating_event() & (ts >= ts_literal(add_months(end, -1)))
                    & (ts < ts_literal(end)))
             .where(F.col("idrutaestacion").isNotNull() & F.col("idsam").isNotNull())
             .select("idsam", "idrutaestacion").distinct())
    return route_components(edges)


def route_demand_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                          half_life_weeks: float = 4.0) -> DataFrame:
    """Forecast of daily validations per route for the week starting on ``as_of``."""
    return weekday_mean_forecast(tables.read_transactions(spark, tables_dir), as_of, half_life_weeks)


def device_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days whose activity departs from the device's usual behaviour."""
    return flag_device_days(tables.read_transactions(spark, tables_dir))


# --------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the tables.
# --------------------------------------------------------------------------

ROUTE_FLEET_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT idsam, idrutaestacion AS r FROM c_transacciones
  WHERE tipoevento IN (4, 8) AND idrutaestacion IS NOT NULL AND idsam IS NOT NULL
    AND fechahoraevento >= TIMESTAMP '2024-06-01 00:00:00'
    AND fechahoraevento < TIMESTAMP '2024-07-01 00:00:00'),
anchor AS (SELECT idsam, min(r) AS m FROM e GROUP BY idsam),
links AS (SELECT e.r AS a, anchor.m AS b FROM e JOIN anchor USING (idsam)
          UNION SELECT anchor.m, e.r FROM e JOIN anchor USING (idsam)
          UNION SELECT r, r FROM e),
reach(a, b) AS (SELECT a, b FROM links
                UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS idrutaestacion, min(b) AS componente, count(DISTINCT b) AS rutas
FROM reach GROUP BY a
"""


def route_demand_forecast_sql(as_of: dt.date = REPORT_DATE, half_life_weeks: float = 4.0) -> str:
    return f"""
WITH h AS (SELECT *, CAST(fechahoraevento AS DATE) AS dia FROM c_transacciones
           WHERE fechahoraevento < TIMESTAMP '{as_of} 00:00:00'),
op AS (SELECT dia, pow(0.5, date_diff('day', dia, DATE '{as_of}') / {7 * half_life_weeks}) AS peso
       FROM (SELECT DISTINCT dia FROM h)),
v AS (SELECT idrutaestacion, dia, count(*) AS n FROM h
      WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553') GROUP BY 1, 2),
r AS (SELECT DISTINCT idrutaestacion FROM v),
d AS (SELECT DATE '{as_of}' + CAST(i AS INTEGER) AS fecha FROM range(7) t(i))
SELECT r.idrutaestacion, d.fecha,
       CASE WHEN dayofweek(d.fecha) BETWEEN 1 AND 5 THEN 'lun_vie'
            WHEN dayofweek(d.fecha) = 6 THEN 'sab' ELSE 'dom' END AS tipo_dia,
       round(coalesce(sum(coalesce(v.n, 0) * op.peso) / sum(op.peso), 0), 4) AS pronostico,
       count(op.dia) AS semanas
FROM r CROSS JOIN d
LEFT JOIN op ON dayofweek(op.dia) = dayofweek(d.fecha)
LEFT JOIN v ON v.dia = op.dia AND v.idrutaestacion IS NOT DISTINCT FROM r.idrutaestacion
GROUP BY r.idrutaestacion, d.fecha
"""


ROUTE_DEMAND_FORECAST_SQL = route_demand_forecast_sql()
