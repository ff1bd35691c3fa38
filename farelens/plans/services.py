"""Daily services and the presence history behind it.

*Daily services* lists which device served which route in each hour of the
day before the run date, with the route's catalogue details, and replaces the
``servicios_diarios`` table. Route codes are upper-cased after the distinct,
so codes that differ only in case give repeated rows, and the catalogue is
joined on upper-cased codes (NULL matching NULL).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import event_date, event_hour, restrict_event_days, ts_literal
from ..operators import presence, quality
from ..session import scratch_path
from ..sources import tables
from ..sources.catalog_tables import replace_table
from .defaults import HISTORY_START, REPORT_DATE
from .inputs import route_hierarchy


def daily_services(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                   bounds: str = "closed") -> DataFrame:
    """Devices per route and hour of the day before ``as_of``, with catalogue details.

    ``bounds="closed"`` includes an event at exactly ``as_of`` 00:00:00, as the
    published table does; ``"half_open"`` leaves it out.
    """
    return presence.daily_services(tables.read_transactions(spark, tables_dir),
                                   tables.read_catalogue(spark, tables_dir), as_of, bounds=bounds)


def daily_services_half_open(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Daily services over ``[as_of - 1 day, as_of)``."""
    return daily_services(spark, tables_dir, as_of, bounds="half_open")


def publish_daily_services(spark: SparkSession, tables_dir: str, target: str,
                           as_of: dt.date = REPORT_DATE, bounds: str = "closed") -> DataFrame:
    """Compute daily services and replace catalog table ``target`` with them."""
    rows = daily_services(spark, tables_dir, as_of, bounds)
    replace_table(rows, target)
    return spark.table(target)


def hourly_presence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (idsam, idrutaestacion, fecha, hora) of operating events, whole history."""
    return presence.hourly_presence(tables.read_transactions(spark, tables_dir))


def daily_presence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (idsam, idrutaestacion, fecha, dia_semana) of operating events."""
    return presence.daily_presence(tables.read_transactions(spark, tables_dir))


def route_daily_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.route_daily_devices(tables.read_transactions(spark, tables_dir))


def route_hourly_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.route_hourly_devices(tables.read_transactions(spark, tables_dir))


def route_service_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.route_service_span(tables.read_transactions(spark, tables_dir))


def multi_route_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.multi_route_devices(tables.read_transactions(spark, tables_dir))


def device_route_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bus's main route per month, by days of operation."""
    return presence.device_route_assignment(tables.read_transactions(spark, tables_dir))


def company_service_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.company_service_hours(tables.read_transactions(spark, tables_dir),
                                          route_hierarchy(spark, tables_dir))


# --------------------------------------------------------------------------
# Backfill: daily services for every run date of the history.
# --------------------------------------------------------------------------

def presence_by_run_date(taps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct device-hours of every run date in ``[first, last]`` in one pass, ``as_of`` first.

    Run date A covers ``[A - 1 day 00:00, A 00:00]`` inclusive, so a row belongs
    to run date ``fecha + 1``, and also to ``fecha`` when it is at exactly midnight.
    """
    ts = F.col("fechahoraevento")
    lo = dt.datetime.combine(first - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(last, dt.time())
    rows = (presence.operating_rows(restrict_event_days(taps, lo.date(), hi.date()))
            .where(ts.between(ts_literal(lo), ts_literal(hi)))
            .select("idsam", "idrutaestacion", event_date("fechahoraevento").alias("fecha"),
                    event_hour("fechahoraevento").alias("hora"),
                    (ts == F.to_date(ts).cast("timestamp_ntz")).alias("medianoche")))
    run_dates = F.when(F.col("medianoche"), F.array(F.date_add("fecha", 1), F.col("fecha"))) \
        .otherwise(F.array(F.date_add("fecha", 1)))
    return (rows.select(F.explode(run_dates).alias("as_of"), "idsam", "idrutaestacion",
                        "fecha", "hora")
            .where((F.col("as_of") >= F.lit(first)) & (F.col("as_of") <= F.lit(last)))
            .distinct())


def written_run_dates(spark: SparkSession, target: str) -> set[dt.date]:
    """Run dates already present as partitions of the backfill at ``target``."""
    return tables.distinct_partition_values(spark, target, "as_of")


def backfill_daily_services(spark: SparkSession, tables_dir: str, target: str,
                            first: dt.date = HISTORY_START + dt.timedelta(days=1),
                            last: dt.date = REPORT_DATE, days_per_job: int = 31,
                            redo: list[dt.date] | None = None) -> list[dt.date]:
    """Write daily services for every run date in ``[first, last]``, partitioned by ``as_of``.

    The feed is read once: the device-hours of all wanted dates are staged below the
    shared checkpoint folder, in date order, and the jobs read their dates from there.

    Resumable: run dates already written are skipped, and each job of up to
    ``days_per_job`` consecutive dates commits its partitions together, so a
    stop loses at most the job in flight. ``redo`` recomputes exactly those
    dates and replaces only their partitions (dynamic partition overwrite).
    Returns the run dates computed by this call.
    """
    taps = tables.read_transactions(spark, tables_dir)
    catalogue = tables.read_catalogue(spark, tables_dir)
    if redo:
        todo = sorted(set(redo))
    else:
        done = written_run_dates(spark, target)
        todo = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        todo = [d for d in todo if d not in done]
    chunks: list[list[dt.date]] = []
    for d in todo:
        if chunks and len(chunks[-1]) < days_per_job and (d - chunks[-1][-1]).days == 1:
            chunks[-1].append(d)
        else:
            chunks.append([d])
    # The catalogue is the same for every job, so its size is checked once.
    small = presence.is_small(catalogue) if chunks else None
    if chunks:
        staged = scratch_path(spark, "device-hours")
        hours = presence_by_run_date(taps, todo[0], todo[-1])
        hours.repartitionByRange("as_of", "idsam").sortWithinPartitions("as_of").write.parquet(staged)
        hours = spark.read.schema(hours.schema).parquet(staged)
    for chunk in chunks:
        wanted = hours.where(F.col("as_of").between(F.lit(chunk[0]), F.lit(chunk[-1])))
        rows = presence.enrich_services(wanted, catalogue, extra=["as_of"], catalogue_is_small=small)
        # Rebalancing by run date groups each date's rows into few files, and
        # lets adaptive execution split a date that holds many rows.
        (rows.hint("rebalance", "as_of").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(target))
        if redo:
            filled = {row["as_of"] for row in rows.select("as_of").distinct().collect()}
            # Dynamic overwrite leaves a partition alone when its date has no rows any more.
            for day in set(chunk) - filled:
                rows.limit(0).drop("as_of").write.mode("overwrite").parquet(f"{target}/as_of={day}")
    return todo


def read_backfill(spark: SparkSession, target: str) -> DataFrame:
    """The backfill with ``as_of`` as the first column."""
    df = spark.read.parquet(target)
    return df.select("as_of", *[c for c in df.columns if c != "as_of"])


def late_service_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating rows that arrived too late for their date's daily services run."""
    return quality.late_service_rows(tables.read_transactions(spark, tables_dir))


# --------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the tables.
# --------------------------------------------------------------------------

CATALOGUE_UPPER_SQL = """SELECT eot, ruta_dec, upper(ruta_hex) AS ruta_hex, sentido, linea, ramal,
       origen, destino, identificacion, identificador_troncal FROM catalogo_rutas"""


def daily_services_sql(as_of: dt.date, half_open: bool = False) -> str:
    lo = as_of - dt.timedelta(days=1)
    upper_bound = (f"fechahoraevento < TIMESTAMP '{as_of} 00:00:00'" if half_open
                   else f"fechahoraevento <= TIMESTAMP '{as_of} 00:00:00'")
    return f"""
WITH p AS (
  SELECT DISTINCT idsam, idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
         CAST(hour(fechahoraevento) AS INTEGER) AS hora
  FROM c_transacciones
  WHERE tipoevento IN (4, 8) AND fechahoraevento >= TIMESTAMP '{lo} 00:00:00' AND {upper_bound}
), c AS ({CATALOGUE_UPPER_SQL})
SELECT p.idsam, upper(p.idrutaestacion) AS idrutaestacion, p.fecha, p.hora, c.eot, c.ruta_dec,
       c.ruta_hex, c.sentido, c.linea, c.ramal, c.origen, c.destino, c.identificacion,
       c.identificador_troncal
FROM p LEFT JOIN c ON upper(p.idrutaestacion) IS NOT DISTINCT FROM c.ruta_hex
ORDER BY c.eot NULLS LAST
"""


DAILY_SERVICES_SQL = daily_services_sql(REPORT_DATE)
DAILY_SERVICES_HALF_OPEN_SQL = daily_services_sql(REPORT_DATE, half_open=True)

DAILY_SERVICES_BACKFILL_SQL = f"""
WITH r AS (
  SELECT idsam, idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
         CAST(hour(fechahoraevento) AS INTEGER) AS hora,
         fechahoraevento = date_trunc('day', fechahoraevento) AS medianoche
  FROM c_transacciones WHERE tipoevento IN (4, 8)
), runs AS (
  SELECT fecha + 1 AS as_of, idsam, idrutaestacion, fecha, hora FROM r
  UNION ALL
  SELECT fecha AS as_of, idsam, idrutaestacion, fecha, hora FROM r WHERE medianoche
), p AS (
  SELECT DISTINCT CAST(as_of AS DATE) AS as_of, idsam, idrutaestacion, fecha, hora FROM runs
  WHERE as_of BETWEEN DATE '{HISTORY_START + dt.timedelta(days=1)}' AND DATE '{REPORT_DATE}'
), c AS ({CATALOGUE_UPPER_SQL})
SELECT p.as_of, p.idsam, upper(p.idrutaestacion) AS idrutaestacion, p.fecha, p.hora, c.eot,
       c.ruta_dec, c.ruta_hex, c.sentido, c.linea, c.ramal, c.origen, c.destino,
       c.identificacion, c.identificador_troncal
FROM p LEFT JOIN c ON upper(p.idrutaestacion) IS NOT DISTINCT FROM c.ruta_hex
"""

DAILY_SERVICES_HISTORY_SQL = f"""
WITH p AS (
  SELECT DISTINCT idsam, idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
         CAST(hour(fechahoraevento) AS INTEGER) AS hora
  FROM c_transacciones WHERE tipoevento IN (4, 8)
), c AS ({CATALOGUE_UPPER_SQL})
SELECT p.idsam, upper(p.idrutaestacion) AS idrutaestacion, p.fecha, p.hora, c.eot, c.ruta_dec,
       c.ruta_hex, c.sentido, c.linea, c.ramal, c.origen, c.destino, c.identificacion,
       c.identificador_troncal
FROM p LEFT JOIN c ON upper(p.idrutaestacion) IS NOT DISTINCT FROM c.ruta_hex
"""

HOURLY_PRESENCE_HISTORY_SQL = """
SELECT DISTINCT idsam, idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
       CAST(hour(fechahoraevento) AS INTEGER) AS hora
FROM c_transacciones WHERE tipoevento IN (4, 8)
"""

DAILY_PRESENCE_HISTORY_SQL = """
SELECT DISTINCT idsam, idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
       CAST(dayofweek(fechahoraevento) AS INTEGER) AS dia_semana
FROM c_transacciones WHERE tipoevento IN (4, 8)
"""

ROUTE_DAILY_DEVICES_SQL = """
SELECT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha, COUNT(DISTINCT idsam) AS dispositivos
FROM c_transacciones WHERE tipoevento IN (4, 8) GROUP BY 1, 2
"""

ROUTE_HOURLY_DEVICES_SQL = """
SELECT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha,
       CAST(hour(fechahoraevento) AS INTEGER) AS hora, COUNT(DISTINCT idsam) AS dispositivos
FROM c_transacciones WHERE tipoevento IN (4, 8) GROUP BY 1, 2, 3
"""

ROUTE_SERVICE_SPAN_SQL = """
SELECT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha, min(fechahoraevento) AS primera,
       max(fechahoraevento) AS ultima, COUNT(DISTINCT hour(fechahoraevento)) AS horas,
       COUNT(DISTINCT idsam) AS dispositivos
FROM c_transacciones WHERE tipoevento IN (4, 8) GROUP BY 1, 2
"""

MULTI_ROUTE_DEVICES_SQL = """
SELECT idsam, CAST(fechahoraevento AS DATE) AS fecha, COUNT(DISTINCT idrutaestacion) AS rutas,
       list_sort(list(DISTINCT idrutaestacion)) AS lista
FROM c_transacciones WHERE tipoevento IN (4, 8) AND idrutaestacion IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT idrutaestacion) >= 2
"""

DEVICE_ROUTE_ASSIGNMENT_SQL = """
WITH d AS (SELECT DISTINCT idsam, idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha
           FROM c_transacciones
           WHERE tipoevento IN (4, 8) AND idrutaestacion IS NOT NULL AND idsam IS NOT NULL),
r AS (SELECT idsam, CAST(date_trunc('month', fecha) AS DATE) AS mes, idrutaestacion,
             count(*) AS dias_ruta FROM d GROUP BY 1, 2, 3),
dv AS (SELECT idsam, CAST(date_trunc('month', fecha) AS DATE) AS mes,
              COUNT(DISTINCT fecha) AS dias FROM d GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY idsam, mes
                                        ORDER BY dias_ruta DESC, idrutaestacion) AS rn,
                  count(*) OVER (PARTITION BY idsam, mes) AS rutas FROM r)
SELECT k.idsam, k.mes, k.idrutaestacion, k.dias_ruta, dv.dias, k.rutas
FROM ranked k JOIN dv ON k.idsam = dv.idsam AND k.mes = dv.mes WHERE k.rn = 1
"""

# Statements over companies read the route hierarchy from the view ``jerarquia_rutas``.
COMPANY_SERVICE_HOURS_SQL = f"""
WITH h AS (SELECT * FROM jerarquia_rutas),
r AS (SELECT DISTINCT idrutaestacion, idsam, CAST(fechahoraevento AS DATE) AS fecha,
             hour(fechahoraevento) AS hora
      FROM c_transacciones WHERE tipoevento IN (4, 8)),
a AS (SELECT DISTINCT h.eot, r.fecha, r.idsam, r.hora FROM r
      LEFT JOIN h ON h.ruta_hex IS NOT DISTINCT FROM r.idrutaestacion)
SELECT eot, fecha, COUNT(*) FILTER (WHERE idsam IS NOT NULL) AS horas_servicio,
       COUNT(DISTINCT idsam) AS dispositivos
FROM a GROUP BY 1, 2
"""

DAILY_SERVICES_LATE_ROWS_SQL = """
WITH r AS (
  SELECT idsam, idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha, hour(fechahoraevento) AS hora,
         fechahoracarga >= CAST(CAST(fechahoraevento AS DATE) + 2 AS TIMESTAMP) AS tarde
  FROM c_transacciones WHERE tipoevento IN (4, 8)
), t AS (
  SELECT fecha, idsam, idrutaestacion, hora, count(*) FILTER (WHERE tarde) AS tardias,
         count(*) FILTER (WHERE NOT tarde) AS a_tiempo
  FROM r GROUP BY ALL
)
SELECT fecha, CAST(sum(tardias) AS BIGINT) AS tardias,
       count(*) FILTER (WHERE tardias > 0 AND a_tiempo = 0) AS presencias_nuevas
FROM t GROUP BY fecha HAVING sum(tardias) > 0
"""
