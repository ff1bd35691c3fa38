"""Transaction feed jobs: reading, deduplication, quality, devices and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.calendar import add_months, month_start, week_start
from ..operators import clocks, devices, events, quality
from ..sources import tables
from .defaults import HISTORY_START, LATE_UPLOAD_SECONDS, REPORT_DATE


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row as stored, under the declared schema, extra columns kept."""
    return tables.read_transactions(spark, tables_dir)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.dedup_events(read_transactions(spark, tables_dir))


def write_dedup_transactions(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the deduplicated feed to Parquet at ``target`` and return it."""
    dedup_transactions(spark, tables_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def repeated_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.repeated_event_keys(read_transactions(spark, tables_dir))


def event_route_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.route_conflicts(read_transactions(spark, tables_dir))


def clock_skew_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clock_skew_rows(read_transactions(spark, tables_dir))


def transaction_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(read_transactions(spark, tables_dir),
                                  tables.read_catalogue(spark, tables_dir))


def quarantine_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable rows of the feed (bad rows go to the quarantine)."""
    good, _ = quality.split_quarantine(read_transactions(spark, tables_dir))
    return good


def write_quarantine(spark: SparkSession, tables_dir: str, clean_target: str,
                     quarantine_target: str) -> tuple[DataFrame, DataFrame]:
    """Write usable rows to ``clean_target`` and bad rows with ``motivo`` to ``quarantine_target``.

    Both outputs use the same reason expression, so every row lands in exactly
    one of them; each is written by its own job over the feed.
    """
    good, bad = quality.split_quarantine(read_transactions(spark, tables_dir))
    good.write.mode("overwrite").parquet(clean_target)
    bad.write.mode("overwrite").parquet(quarantine_target)
    return spark.read.parquet(clean_target), spark.read.parquet(quarantine_target)


def event_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_type_profile(read_transactions(spark, tables_dir))


def operating_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.operating_calendar(read_transactions(spark, tables_dir))


def device_clock_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely true times of events stamped by a wrong clock, so that reports count them on the right date."""
    return clocks.corrected_times(read_transactions(spark, tables_dir))


def recover_event_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of events sent without a usable one, so that their fares and service find a company."""
    return events.recovered_routes(read_transactions(spark, tables_dir), tables.read_catalogue(spark, tables_dir))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.device_daily_summary(read_transactions(spark, tables_dir))


def device_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.device_lifecycle(read_transactions(spark, tables_dir))


def inactive_devices(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    end = month_start(as_of)
    return devices.inactive_devices(read_transactions(spark, tables_dir), add_months(end, -1), end,
                                    week_start(as_of) - dt.timedelta(days=7))


def device_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.sequence_gaps(read_transactions(spark, tables_dir))


def upload_latency_by_device(spark: SparkSession, tables_dir: str,
                             limit_seconds: int = LATE_UPLOAD_SECONDS) -> DataFrame:
    return devices.upload_latency(read_transactions(spark, tables_dir), limit_seconds)


def route_missing_days(spark: SparkSession, tables_dir: str, first: dt.date = HISTORY_START,
                       as_of: dt.date = REPORT_DATE) -> DataFrame:
    return quality.route_missing_days(read_transactions(spark, tables_dir), first,
                                      as_of - dt.timedelta(days=1))


# --------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the tables.
# --------------------------------------------------------------------------

EVENT_COLUMNS_SQL = ("idsam, consecutivoevento, serialmediopago, fechahoraevento, idproducto, "
                     "identidad, iddispositivo, montoevento, tipoevento, idrutaestacion")

READ_TRANSACTIONS_SQL = f"SELECT {EVENT_COLUMNS_SQL}, fechahoracarga FROM c_transacciones"

DEDUP_TRANSACTIONS_SQL = f"""
SELECT {EVENT_COLUMNS_SQL}, min(fechahoracarga) AS fechahoracarga
FROM c_transacciones GROUP BY ALL
"""

REPEATED_EVENT_KEYS_SQL = f"""
WITH k AS (SELECT CAST(idsam AS VARCHAR) || CAST(consecutivoevento AS VARCHAR)
                  || CAST(serialmediopago AS VARCHAR) AS evento, {EVENT_COLUMNS_SQL}
           FROM c_transacciones),
e AS (SELECT evento, {EVENT_COLUMNS_SQL}, count(*) AS n FROM k WHERE evento IS NOT NULL GROUP BY ALL)
SELECT evento, CAST(sum(n) AS BIGINT) AS filas, count(*) AS variantes
FROM e GROUP BY evento HAVING sum(n) > 1
"""

EVENT_ROUTE_CONFLICTS_SQL = """
SELECT idsam, consecutivoevento,
       COUNT(DISTINCT idrutaestacion) + max(CASE WHEN idrutaestacion IS NULL THEN 1 ELSE 0 END) AS rutas,
       count(*) AS filas,
       coalesce(list_sort(list(DISTINCT idrutaestacion) FILTER (WHERE idrutaestacion IS NOT NULL)),
                []::VARCHAR[]) AS lista
FROM c_transacciones WHERE idsam IS NOT NULL AND consecutivoevento IS NOT NULL
GROUP BY 1, 2
HAVING COUNT(DISTINCT idrutaestacion) + max(CASE WHEN idrutaestacion IS NULL THEN 1 ELSE 0 END) > 1
"""

CLOCK_SKEW_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS_SQL}, fechahoracarga FROM c_transacciones
WHERE fechahoraevento > fechahoracarga
"""

TRANSACTION_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT DISTINCT ruta_hex FROM catalogo_rutas WHERE ruta_hex IS NOT NULL),
t AS (SELECT x.*, c.ruta_hex IS NOT NULL AS catalogada
      FROM c_transacciones x LEFT JOIN c ON x.idrutaestacion = c.ruta_hex),
s AS (SELECT count(*) AS filas_totales,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM c_transacciones))
               AS repetidas,
             count(*) FILTER (WHERE idrutaestacion IS NULL) AS ruta_nula,
             count(*) FILTER (WHERE idrutaestacion IS NOT NULL AND NOT catalogada) AS ruta_no_catalogada,
             count(*) FILTER (WHERE idproducto IS NULL) AS producto_nulo,
             count(*) FILTER (WHERE tipoevento = 4 AND serialmediopago IS NULL) AS validacion_sin_tarjeta,
             count(*) FILTER (WHERE montoevento IS NULL) AS monto_nulo,
             count(*) FILTER (WHERE fechahoraevento > fechahoracarga) AS evento_tras_carga
      FROM t)
SELECT control, CAST(filas AS BIGINT) AS filas FROM s
UNPIVOT (filas FOR control IN (filas_totales, repetidas, ruta_nula, ruta_no_catalogada, producto_nulo,
                               validacion_sin_tarjeta, monto_nulo, evento_tras_carga))
"""

QUARANTINE_TRANSACTIONS_SQL = f"""
SELECT {EVENT_COLUMNS_SQL}, fechahoracarga FROM c_transacciones
WHERE idsam IS NOT NULL AND fechahoraevento IS NOT NULL AND tipoevento IS NOT NULL
  AND NOT coalesce(fechahoraevento > fechahoracarga, false)
"""

EVENT_TYPE_PROFILE_SQL = """
SELECT CAST(fechahoraevento AS DATE) AS fecha, tipoevento, count(*) AS filas,
       COUNT(DISTINCT idsam) AS dispositivos
FROM c_transacciones GROUP BY 1, 2
"""

_DAY_TYPE_OF_FECHA = ("CASE WHEN dayofweek(fecha) BETWEEN 1 AND 5 THEN 'lun_vie' "
                      "WHEN dayofweek(fecha) = 6 THEN 'sab' WHEN dayofweek(fecha) = 0 THEN 'dom' END")

OPERATING_CALENDAR_SQL = f"""
SELECT fecha, {_DAY_TYPE_OF_FECHA} AS tipo_dia, filas, dispositivos FROM (
  SELECT CAST(fechahoraevento AS DATE) AS fecha, count(*) AS filas, COUNT(DISTINCT idsam) AS dispositivos
  FROM c_transacciones GROUP BY 1)
"""

DEVICE_DAILY_SUMMARY_SQL = """
SELECT idsam, CAST(fechahoraevento AS DATE) AS fecha, count(*) AS filas,
       count(*) FILTER (WHERE tipoevento = 4) AS validaciones,
       COUNT(DISTINCT idrutaestacion) AS rutas, min(fechahoraevento) AS primera,
       max(fechahoraevento) AS ultima
FROM c_transacciones GROUP BY 1, 2
"""

DEVICE_LIFECYCLE_SQL = """
SELECT idsam, min(fechahoraevento) AS primera, max(fechahoraevento) AS ultima,
       COUNT(DISTINCT CAST(fechahoraevento AS DATE)) AS dias, count(*) AS filas
FROM c_transacciones GROUP BY 1
"""

INACTIVE_DEVICES_SQL = """
SELECT idsam, max(fechahoraevento) AS ultima, COUNT(DISTINCT idrutaestacion) AS rutas
FROM c_transacciones
WHERE tipoevento IN (4, 8) AND fechahoraevento >= TIMESTAMP '2024-06-01 00:00:00'
  AND fechahoraevento < TIMESTAMP '2024-07-01 00:00:00' AND idsam IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE fechahoraevento >= TIMESTAMP '2024-06-24 00:00:00') = 0
"""

DEVICE_SEQUENCE_GAPS_SQL = """
SELECT idsam, min(consecutivoevento) AS minimo, max(consecutivoevento) AS maximo,
       COUNT(DISTINCT consecutivoevento) AS distintos,
       max(consecutivoevento) - min(consecutivoevento) + 1 - COUNT(DISTINCT consecutivoevento) AS faltantes
FROM c_transacciones WHERE consecutivoevento IS NOT NULL GROUP BY 1
"""

UPLOAD_LATENCY_BY_DEVICE_SQL = """
SELECT idsam, count(*) AS filas,
       CAST(trunc(max(datediff('microsecond', fechahoraevento, fechahoracarga)) / 1000000) AS BIGINT)
         AS atraso_max_seg,
       count(*) FILTER (WHERE datediff('microsecond', fechahoraevento, fechahoracarga) > 86400000000)
         AS filas_tardias
FROM c_transacciones GROUP BY 1
"""

ROUTE_MISSING_DAYS_SQL = f"""
WITH r AS (SELECT * FROM c_transacciones
           WHERE fechahoraevento >= TIMESTAMP '2023-01-01 00:00:00'
             AND fechahoraevento < TIMESTAMP '2024-07-03 00:00:00'),
op AS (SELECT DISTINCT CAST(fechahoraevento AS DATE) AS fecha FROM r),
served AS (SELECT DISTINCT idrutaestacion, CAST(fechahoraevento AS DATE) AS fecha FROM r
           WHERE tipoevento IN (4, 8) AND idrutaestacion IS NOT NULL),
spans AS (SELECT idrutaestacion, min(fecha) AS primera, max(fecha) AS ultima FROM served GROUP BY 1)
SELECT s.idrutaestacion, op.fecha, {_DAY_TYPE_OF_FECHA.replace('fecha', 'op.fecha')} AS tipo_dia
FROM spans s JOIN op ON op.fecha BETWEEN s.primera AND s.ultima
WHERE NOT EXISTS (SELECT 1 FROM served v WHERE v.idrutaestacion = s.idrutaestacion
                  AND v.fecha = op.fecha)
"""

DEVICE_CLOCK_CORRECTION_SQL = """
WITH e AS (SELECT idsam, consecutivoevento, fechahoraevento, min(fechahoracarga) AS carga,
                  date_diff('microsecond', fechahoraevento, min(fechahoracarga)) AS delay
           FROM c_transacciones GROUP BY 1, 2, 3),
good AS (SELECT * FROM e WHERE delay BETWEEN 0 AND 90 * 86400000000),
usual AS (SELECT idsam, quantile_disc(delay, 0.5) AS usual FROM good GROUP BY 1),
wrong AS (SELECT e.*, coalesce(usual, (SELECT quantile_disc(delay, 0.5) FROM good)) AS usual
          FROM e LEFT JOIN usual USING (idsam) WHERE NOT delay BETWEEN 0 AND 90 * 86400000000)
SELECT idsam, consecutivoevento, fechahoraevento, carga, carga - to_microseconds(usual) AS hora_estimada,
       (usual - delay) / 1e6 AS desfase_seg
FROM wrong
"""

RECOVER_EVENT_ROUTES_SQL = """
WITH rows AS (SELECT idsam AS i, consecutivoevento AS c, fechahoraevento AS t, fechahoracarga AS up, upper(idrutaestacion) AS r,
                     coalesce(upper(idrutaestacion) IN (SELECT upper(ruta_hex) FROM catalogo_rutas WHERE ruta_hex IS NOT NULL), false) AS known
              FROM c_transacciones),
own AS (SELECT i, c, t, r FROM rows WHERE known QUALIFY row_number() OVER (PARTITION BY i, c, t ORDER BY up DESC, r) = 1),
lacking AS (SELECT DISTINCT i, c, t FROM rows WHERE NOT known),
near AS (SELECT l.i, l.c, l.t,
                (SELECT list(DISTINCT r) FROM own WHERE own.i = l.i AND own.t = (SELECT max(o.t) FROM own o WHERE o.i = l.i AND o.t::DATE = l.t::DATE AND o.t <= l.t)) AS b,
                (SELECT list(DISTINCT r) FROM own WHERE own.i = l.i AND own.t = (SELECT min(o.t) FROM own o WHERE o.i = l.i AND o.t::DATE = l.t::DATE AND o.t >= l.t)) AS a
         FROM lacking l)
SELECT i AS idsam, c AS consecutivoevento, t AS fechahoraevento,
       coalesce(own.r, CASE WHEN len(a) = 1 AND a = b THEN a[1] END) AS idrutaestacion,
       CASE WHEN own.r IS NOT NULL THEN 'copia' WHEN len(a) = 1 AND a = b THEN 'vecinos' END AS fuente
FROM near LEFT JOIN own USING (i, c, t)
"""
