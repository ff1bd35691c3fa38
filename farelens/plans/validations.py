"""Fare validation reports: per route and day, side-by-side days, rankings and mixes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.calendar import add_months, month_start, week_start
from ..operators import validations as val
from ..sources import tables
from .defaults import REPORT_DATE, REPORT_DAYS
from .inputs import route_hierarchy

JUNE_2024 = tuple(dt.date(2024, 6, d) for d in range(1, 31))


def _report_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_hierarchy(spark, tables_dir).select("gre_nombre", "eot", "ruta_hex")


def validation_report(spark: SparkSession, tables_dir: str, days=REPORT_DAYS,
                      bounds: str = "closed") -> DataFrame:
    """Validations per route on ``days`` side by side, reconciled with the hierarchy.

    ``bounds="closed"`` counts each day from 00:00:00 to 23:59:59.000
    inclusive, as the published report does; ``"half_open"`` counts whole days.
    """
    return val.validation_report(tables.read_transactions(spark, tables_dir),
                                 _report_hierarchy(spark, tables_dir), list(days), bounds)


def validation_report_half_open(spark: SparkSession, tables_dir: str,
                                days=REPORT_DAYS) -> DataFrame:
    return validation_report(spark, tables_dir, days, bounds="half_open")


def validation_report_month(spark: SparkSession, tables_dir: str, days=JUNE_2024) -> DataFrame:
    """The report widened to every day of a month, one count column per day."""
    return validation_report(spark, tables_dir, days)


def export_report(report: DataFrame, path: str, by_company: bool = False,
                  delimiter: str = ",") -> None:
    """Write a report as delimited text with a header row, keeping the row order.

    The rows keep their global order in one part file per output folder; with
    ``by_company`` there is one folder per ``eot``. A report has one row per
    route, so a single file per folder is small.
    """
    # Spark's CSV writer trims values by default; names with blanks must survive.
    writer = (report.coalesce(1).write.mode("overwrite").option("header", True)
              .option("delimiter", delimiter)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if by_company:
        writer = writer.partitionBy("eot")
    writer.csv(path)


def daily_validations_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.daily_validations(tables.read_transactions(spark, tables_dir))


def hourly_validations_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.hourly_validations(tables.read_transactions(spark, tables_dir))


def _previous_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    end = month_start(as_of)
    return add_months(end, -1), end


def peak_hour_by_route(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    first, end = _previous_month(as_of)
    return val.peak_hour(tables.read_transactions(spark, tables_dir), first, end)


def route_occupancy_profile(spark: SparkSession, tables_dir: str,
                            as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Share of each route's validations by hour of day and day type in the previous month."""
    first, end = _previous_month(as_of)
    return val.hourly_profile(tables.read_transactions(spark, tables_dir), first, end)


def top_routes_by_validations(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                              n: int = 10) -> DataFrame:
    first, end = _previous_month(as_of)
    return val.top_routes(tables.read_transactions(spark, tables_dir), first, end, n)


def weekly_validation_trend(spark: SparkSession, tables_dir: str,
                            as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Validations per route and complete Monday-based week, with the change from the week before."""
    return val.weekly_trend(tables.read_transactions(spark, tables_dir), week_start(as_of))


def company_daily_validations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.company_daily_validations(tables.read_transactions(spark, tables_dir),
                                         route_hierarchy(spark, tables_dir))


def product_validation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.product_mix(tables.read_transactions(spark, tables_dir))


def riders_by_route_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.riders(tables.read_transactions(spark, tables_dir))


def approx_riders_by_route_day(spark: SparkSession, tables_dir: str, sketch_bits: int = 12) -> DataFrame:
    return val.riders(tables.read_transactions(spark, tables_dir), sketch_bits=sketch_bits)


def approx_daily_validation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.daily_validation_quantiles(
        val.daily_validations(tables.read_transactions(spark, tables_dir)))


# --------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the tables.
# --------------------------------------------------------------------------

_VALIDATION_SQL = "tipoevento = 4 AND idproducto IN ('4d4f', '4553')"


def _day_sql(d: dt.date, bounds: str) -> str:
    if bounds == "closed":
        return (f"fechahoraevento BETWEEN TIMESTAMP '{d} 00:00:00' "
                f"AND TIMESTAMP '{d} 23:59:59'")
    return (f"fechahoraevento >= TIMESTAMP '{d} 00:00:00' "
            f"AND fechahoraevento < TIMESTAMP '{d + dt.timedelta(days=1)} 00:00:00'")


def validation_report_sql(days, bounds: str = "closed") -> str:
    sums = ",\n       ".join(
        f"CAST(sum(CASE WHEN {_day_sql(d, bounds)} THEN 1 END) AS BIGINT) AS {val.day_column(d)}"
        for d in days)
    any_day = " OR ".join(f"({_day_sql(d, bounds)})" for d in days)
    cols = ", ".join(f"v.{val.day_column(d)}" for d in days)
    return f"""
WITH h AS (SELECT * FROM jerarquia_rutas),
v AS (SELECT idrutaestacion,
       {sums}
      FROM c_transacciones WHERE {_VALIDATION_SQL} AND ({any_day}) GROUP BY idrutaestacion)
SELECT h.gre_nombre, h.eot, h.ruta_hex, v.idrutaestacion, {cols}
FROM h FULL OUTER JOIN v ON h.ruta_hex IS NOT DISTINCT FROM v.idrutaestacion
ORDER BY coalesce(h.ruta_hex, v.idrutaestacion) NULLS LAST
"""


VALIDATION_REPORT_SQL = validation_report_sql(REPORT_DAYS)
VALIDATION_REPORT_HALF_OPEN_SQL = validation_report_sql(REPORT_DAYS, "half_open")
VALIDATION_REPORT_MONTH_SQL = validation_report_sql(JUNE_2024)

DAILY_VALIDATIONS_BY_ROUTE_SQL = f"""
SELECT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha, count(*) AS validaciones
FROM c_transacciones WHERE {_VALIDATION_SQL} GROUP BY 1, 2
"""

HOURLY_VALIDATIONS_BY_ROUTE_SQL = f"""
SELECT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
       CAST(hour(fechahoraevento) AS INTEGER) AS hora, count(*) AS validaciones
FROM c_transacciones WHERE {_VALIDATION_SQL} GROUP BY 1, 2, 3
"""

_MONTH_SQL = (f"{_VALIDATION_SQL} AND fechahoraevento >= TIMESTAMP '2024-06-01 00:00:00' "
              "AND fechahoraevento < TIMESTAMP '2024-07-01 00:00:00'")

PEAK_HOUR_BY_ROUTE_SQL = f"""
WITH h AS (SELECT idrutaestacion, CAST(hour(fechahoraevento) AS INTEGER) AS hora,
                  count(*) AS validaciones
           FROM c_transacciones WHERE {_MONTH_SQL} GROUP BY 1, 2)
SELECT idrutaestacion, hora, validaciones FROM (
  SELECT *, row_number() OVER (PARTITION BY idrutaestacion ORDER BY validaciones DESC, hora) AS rn
  FROM h) WHERE rn = 1
"""

ROUTE_OCCUPANCY_PROFILE_SQL = f"""
WITH h AS (
  SELECT idrutaestacion,
         CASE WHEN dayofweek(fechahoraevento) BETWEEN 1 AND 5 THEN 'lun_vie'
              WHEN dayofweek(fechahoraevento) = 6 THEN 'sab' ELSE 'dom' END AS tipo_dia,
         CAST(hour(fechahoraevento) AS INTEGER) AS hora, count(*) AS validaciones
  FROM c_transacciones WHERE {_MONTH_SQL} GROUP BY 1, 2, 3)
SELECT idrutaestacion, tipo_dia, hora, validaciones,
       CAST(validaciones AS DOUBLE)
         / sum(validaciones) OVER (PARTITION BY idrutaestacion, tipo_dia) AS participacion
FROM h
"""

TOP_ROUTES_BY_VALIDATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY validaciones DESC, idrutaestacion) AS INTEGER) AS puesto,
       idrutaestacion, validaciones
FROM (SELECT idrutaestacion, count(*) AS validaciones FROM c_transacciones
      WHERE {_MONTH_SQL} AND idrutaestacion IS NOT NULL GROUP BY 1)
ORDER BY validaciones DESC, idrutaestacion LIMIT 10
"""

WEEKLY_VALIDATION_TREND_SQL = f"""
WITH w AS (SELECT idrutaestacion, CAST(date_trunc('week', fechahoraevento) AS DATE) AS semana,
                  count(*) AS n
           FROM c_transacciones
           WHERE {_VALIDATION_SQL} AND fechahoraevento < TIMESTAMP '{week_start(REPORT_DATE)} 00:00:00'
           GROUP BY 1, 2),
rows AS (SELECT * FROM w
         UNION ALL
         SELECT idrutaestacion, semana + 7, 0 FROM w
         WHERE semana + 7 < DATE '{week_start(REPORT_DATE)}'
           AND NOT EXISTS (SELECT 1 FROM w x WHERE x.semana = w.semana + 7
                           AND x.idrutaestacion IS NOT DISTINCT FROM w.idrutaestacion)),
a AS (SELECT r.idrutaestacion, r.semana, r.n AS validaciones,
             CASE WHEN r.semana > min(r.semana) OVER (PARTITION BY r.idrutaestacion)
                  THEN coalesce(p.n, 0) END AS anterior
      FROM rows r LEFT JOIN w p ON p.semana = r.semana - 7
                               AND p.idrutaestacion IS NOT DISTINCT FROM r.idrutaestacion)
SELECT idrutaestacion, semana, validaciones, anterior,
       CASE WHEN anterior > 0 THEN (validaciones - anterior) / anterior END AS variacion
FROM a
"""

COMPANY_DAILY_VALIDATIONS_SQL = f"""
WITH h AS (SELECT * FROM jerarquia_rutas)
SELECT h.eot, CAST(t.fechahoraevento AS DATE) AS fecha, count(*) AS validaciones
FROM c_transacciones t LEFT JOIN h ON h.ruta_hex IS NOT DISTINCT FROM t.idrutaestacion
WHERE t.tipoevento = 4 AND t.idproducto IN ('4d4f', '4553') GROUP BY 1, 2
"""

PRODUCT_VALIDATION_MIX_SQL = """
SELECT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha, idproducto, count(*) AS filas
FROM c_transacciones WHERE tipoevento = 4 GROUP BY 1, 2, 3
"""

RIDERS_BY_ROUTE_DAY_SQL = """
SELECT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
       COUNT(DISTINCT serialmediopago) AS tarjetas
FROM c_transacciones WHERE tipoevento = 4 AND serialmediopago IS NOT NULL GROUP BY 1, 2
"""
