"""Service regularity jobs: the measures, their stored table, refresh and series.

The stored table ``promedio_diario_operacion`` keeps the long-form measures
(see :mod:`farelens.operators.regularity`) with a computation date. A refresh
recomputes only the stale periods and publishes the table with a backup in
``promedio_diario_operacion_backup``, restoring the old rows if publishing
fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.calendar import PERIOD_NAMES, add_months, month_start, week_start
from ..operators import regularity as reg
from ..operators import regularity_state as state
from ..sources import catalog_tables, tables
from .defaults import HISTORY_START, REPORT_DATE
from .inputs import route_hierarchy


def route_regularity(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Devices per operating day by route, previous year/month/week x day type, with hierarchy."""
    out = reg.route_regularity(tables.read_transactions(spark, tables_dir), as_of,
                               hierarchy=route_hierarchy(spark, tables_dir))
    return out.select(*schemas.REGULARITY_COLUMNS)


def approx_devices_by_route(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                            rsd: float = 0.01) -> DataFrame:
    """The route measure with HyperLogLog++ device counts; ``dias`` stays exact."""
    return reg.route_regularity(tables.read_transactions(spark, tables_dir), as_of,
                                approx_rsd=rsd, stamp=False)


def mean_daily_devices(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reg.mean_daily_devices(tables.read_transactions(spark, tables_dir), as_of)


def route_service_variability(spark: SparkSession, tables_dir: str,
                              as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Mean and variability of daily buses per route, period and day type."""
    return reg.service_variability(tables.read_transactions(spark, tables_dir), as_of)


def regularity_by_company(spark: SparkSession, tables_dir: str,
                          as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reg.grouped_regularity(tables.read_transactions(spark, tables_dir),
                                  route_hierarchy(spark, tables_dir), "eot", as_of)


def regularity_by_trunk(spark: SparkSession, tables_dir: str,
                        as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reg.grouped_regularity(tables.read_transactions(spark, tables_dir),
                                  route_hierarchy(spark, tables_dir), "troncal", as_of)


def regularity_by_association(spark: SparkSession, tables_dir: str,
                              as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reg.grouped_regularity(tables.read_transactions(spark, tables_dir),
                                  route_hierarchy(spark, tables_dir), "gre_nombre", as_of)


def last_complete_month(as_of: dt.date) -> dt.date:
    return add_months(month_start(as_of), -1)


def regularity_monthly_series(spark: SparkSession, tables_dir: str,
                              first: dt.date = HISTORY_START,
                              as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The measure for every complete calendar month from ``first`` before ``as_of``."""
    return reg.monthly_series(tables.read_transactions(spark, tables_dir), month_start(first),
                              last_complete_month(as_of))


def regularity_weekly_series(spark: SparkSession, tables_dir: str,
                             first: dt.date = HISTORY_START,
                             as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The measure for every complete Monday-based week from the first Monday on or after ``first``."""
    return reg.weekly_series(tables.read_transactions(spark, tables_dir), first,
                             week_start(as_of) - dt.timedelta(days=7))


def stale_periods(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return state.stale_periods(tables.read_stored_regularity(spark, tables_dir), as_of)


def regularity_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.regularity_wide(tables.read_stored_regularity(spark, tables_dir))


# --------------------------------------------------------------------------
# Stored table: snapshot, restore and refresh in the Spark catalog.
# --------------------------------------------------------------------------

def empty_regularity(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.REGULARITY)


def refresh_regularity(spark: SparkSession, taps: DataFrame, hierarchy: DataFrame, table: str,
                       backup: str, as_of: dt.date) -> list[str]:
    """Recompute the stale periods of catalog table ``table`` and publish it with a backup.

    One run date drives both the staleness test and the computation. Fresh
    periods keep their stored rows; stale periods are replaced by the rows
    computed for ``as_of`` and stamped ``fecha_calculo = as_of``. Nothing is
    written when no period is stale. The previous table becomes ``backup``;
    if publishing fails the old rows are put back and the error raised. A
    missing table counts as all periods stale. Returns the stale periods.
    """
    exists = catalog_tables.table_exists(spark, table)
    stored = (schemas.conform(spark.table(table), schemas.REGULARITY) if exists
              else empty_regularity(spark))
    flags = state.stale_periods(stored, as_of).collect()  # three rows
    stale = [r.periodo for r in flags if r.recalcular]
    if not stale:
        return []
    recomputed = reg.route_regularity(taps, as_of, hierarchy=hierarchy, periods=stale)
    rows = state.refreshed_rows(stored, recomputed, stale)
    catalog_tables.publish_with_backup(spark, rows, table, backup)
    return stale


def snapshot_regularity(spark: SparkSession, table: str, backup: str,
                        refresh: bool = False) -> DataFrame:
    """Copy ``table`` to ``backup`` unless a backup exists (or ``refresh``); return the backup."""
    catalog_tables.snapshot_table(spark, table, backup, refresh=refresh)
    return spark.table(backup)


def restore_regularity_backup(spark: SparkSession, table: str, backup: str) -> DataFrame:
    """Put ``backup`` back in place of ``table``; raises when there is no backup."""
    catalog_tables.restore_from_backup(spark, table, backup)
    return spark.table(table)


# --------------------------------------------------------------------------
# Incremental monthly series stored as Parquet partitioned by month.
# --------------------------------------------------------------------------

def stored_months(spark: SparkSession, target: str) -> set[dt.date]:
    return tables.distinct_partition_values(spark, target, "mes")


def update_monthly_series(spark: SparkSession, tables_dir: str, target: str,
                          first: dt.date = HISTORY_START, as_of: dt.date = REPORT_DATE,
                          months_per_job: int = 6) -> list[dt.date]:
    """Append every complete month missing from the series stored at ``target``.

    Months already stored are left alone. Each job writes up to
    ``months_per_job`` months as partitions ``mes=...``; a partition appears
    in one commit, so a month is visible all at once, and a rerun after a stop
    computes only the months still missing. Returns the months computed.
    """
    taps = tables.read_transactions(spark, tables_dir)
    last = last_complete_month(as_of)
    months, m = [], month_start(first)
    while m <= last:
        months.append(m)
        m = add_months(m, 1)
    done = stored_months(spark, target)
    todo = [m for m in months if m not in done]
    for i in range(0, len(todo), months_per_job):
        chunk = todo[i:i + months_per_job]
        rows = reg.monthly_series(taps, chunk[0], chunk[-1]).where(F.col("mes").isin(*chunk))
        (rows.hint("rebalance", "mes").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("mes").parquet(target))
    return todo


def read_monthly_series(spark: SparkSession, target: str) -> DataFrame:
    df = spark.read.parquet(target)
    return df.select("mes", "tipo_dia", "idrutaestacion", "dispositivos", "dias", "promedio")


# --------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the tables.
# --------------------------------------------------------------------------

_DAY_TYPE_SQL = ("CASE WHEN dayofweek(fechahoraevento) BETWEEN 1 AND 5 THEN 'lun_vie' "
                 "WHEN dayofweek(fechahoraevento) = 6 THEN 'sab' "
                 "WHEN dayofweek(fechahoraevento) = 0 THEN 'dom' END")


def _periods_sql(as_of: dt.date) -> str:
    from ..functions.calendar import previous_periods
    values = ", ".join(f"('{p.name}', DATE '{p.start}', DATE '{p.end}')"
                       for p in previous_periods(as_of))
    return f"periods(periodo, lo, hi) AS (VALUES {values})"


def _measure_sql(as_of: dt.date, group_expr: str, group_name: str, join: str = "") -> str:
    return f"""
{_periods_sql(as_of)},
t AS (SELECT *, CAST(fechahoraevento AS DATE) AS fecha, {_DAY_TYPE_SQL} AS tipo_dia
      FROM c_transacciones),
dias AS (SELECT p.periodo, t.tipo_dia, COUNT(DISTINCT t.fecha) AS dias
         FROM t JOIN periods p ON t.fecha >= p.lo AND t.fecha < p.hi GROUP BY 1, 2),
dev AS (SELECT p.periodo, t.tipo_dia, {group_expr} AS {group_name},
               COUNT(DISTINCT t.idsam) AS dispositivos
        FROM t JOIN periods p ON t.fecha >= p.lo AND t.fecha < p.hi {join}
        WHERE t.tipoevento IN (4, 8) GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT t.idsam) > 0)"""


def route_regularity_sql(as_of: dt.date) -> str:
    return f"""
WITH h AS (SELECT * FROM jerarquia_rutas), {_measure_sql(as_of, "t.idrutaestacion", "idrutaestacion")}
SELECT h.gre_nombre, h.eot, h.troncal, h.ruta_hex, d.idrutaestacion, d.periodo, d.tipo_dia,
       d.dispositivos, x.dias, d.dispositivos // x.dias AS promedio,
       DATE '{as_of}' AS fecha_calculo
FROM dev d JOIN dias x ON d.periodo = x.periodo AND d.tipo_dia = x.tipo_dia
LEFT JOIN h ON h.ruta_hex IS NOT DISTINCT FROM d.idrutaestacion
"""


def grouped_regularity_sql(as_of: dt.date, group_col: str) -> str:
    join = (f"LEFT JOIN (SELECT DISTINCT ruta_hex, {group_col} FROM h) hg "
            "ON hg.ruta_hex IS NOT DISTINCT FROM t.idrutaestacion")
    return f"""
WITH h AS (SELECT * FROM jerarquia_rutas), {_measure_sql(as_of, f"hg.{group_col}", group_col, join)}
SELECT d.{group_col}, d.periodo, d.tipo_dia, d.dispositivos, x.dias,
       d.dispositivos // x.dias AS promedio
FROM dev d JOIN dias x ON d.periodo = x.periodo AND d.tipo_dia = x.tipo_dia
"""


ROUTE_REGULARITY_SQL = route_regularity_sql(REPORT_DATE)
REGULARITY_BY_COMPANY_SQL = grouped_regularity_sql(REPORT_DATE, "eot")
REGULARITY_BY_TRUNK_SQL = grouped_regularity_sql(REPORT_DATE, "troncal")
REGULARITY_BY_ASSOCIATION_SQL = grouped_regularity_sql(REPORT_DATE, "gre_nombre")

MEAN_DAILY_DEVICES_SQL = f"""
WITH {_measure_sql(REPORT_DATE, "t.idrutaestacion", "idrutaestacion")},
daily AS (SELECT p.periodo, t.tipo_dia, t.idrutaestacion, t.fecha, COUNT(DISTINCT t.idsam) AS n
          FROM t JOIN periods p ON t.fecha >= p.lo AND t.fecha < p.hi
          WHERE t.tipoevento IN (4, 8) GROUP BY 1, 2, 3, 4)
SELECT d.idrutaestacion, d.periodo, d.tipo_dia, x.dias, CAST(sum(d.n) AS DOUBLE) / x.dias AS media
FROM daily d JOIN dias x ON d.periodo = x.periodo AND d.tipo_dia = x.tipo_dia
GROUP BY d.idrutaestacion, d.periodo, d.tipo_dia, x.dias
"""

ROUTE_SERVICE_VARIABILITY_SQL = f"""
WITH {_measure_sql(REPORT_DATE, "t.idrutaestacion", "idrutaestacion")},
daily AS (SELECT p.periodo, t.tipo_dia, t.idrutaestacion, t.fecha, COUNT(DISTINCT t.idsam) AS n
          FROM t JOIN periods p ON t.fecha >= p.lo AND t.fecha < p.hi
          WHERE t.tipoevento IN (4, 8) GROUP BY 1, 2, 3, 4),
s AS (SELECT periodo, tipo_dia, idrutaestacion, count(*) AS dias_con_servicio,
             CAST(sum(n) AS DOUBLE) AS s1, CAST(sum(n * n) AS DOUBLE) AS s2
      FROM daily GROUP BY 1, 2, 3)
SELECT s.idrutaestacion, s.periodo, s.tipo_dia, x.dias, s.dias_con_servicio,
       s.s1 / x.dias AS media,
       sqrt(greatest(s.s2 / x.dias - (s.s1 / x.dias) * (s.s1 / x.dias), 0.0)) AS desvio,
       CASE WHEN s.s1 / x.dias > 0
            THEN sqrt(greatest(s.s2 / x.dias - (s.s1 / x.dias) * (s.s1 / x.dias), 0.0)) / (s.s1 / x.dias)
       END AS cv
FROM s JOIN dias x ON s.periodo = x.periodo AND s.tipo_dia = x.tipo_dia
"""


def _series_sql(label_expr: str, label_name: str, lo: dt.date, hi: dt.date) -> str:
    return f"""
WITH t AS (SELECT *, CAST(fechahoraevento AS DATE) AS fecha, {_DAY_TYPE_SQL} AS tipo_dia
           FROM c_transacciones
           WHERE fechahoraevento >= TIMESTAMP '{lo} 00:00:00'
             AND fechahoraevento < TIMESTAMP '{hi} 00:00:00'),
dias AS (SELECT {label_expr} AS {label_name}, tipo_dia, COUNT(DISTINCT fecha) AS dias
         FROM t GROUP BY 1, 2),
dev AS (SELECT {label_expr} AS {label_name}, tipo_dia, idrutaestacion,
               COUNT(DISTINCT idsam) AS dispositivos
        FROM t WHERE tipoevento IN (4, 8) GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT idsam) > 0)
SELECT d.{label_name}, d.tipo_dia, d.idrutaestacion, d.dispositivos, x.dias,
       d.dispositivos // x.dias AS promedio
FROM dev d JOIN dias x ON d.{label_name} = x.{label_name} AND d.tipo_dia = x.tipo_dia
"""


REGULARITY_MONTHLY_SERIES_SQL = _series_sql(
    "CAST(date_trunc('month', fecha) AS DATE)", "mes", HISTORY_START, month_start(REPORT_DATE))
REGULARITY_WEEKLY_SERIES_SQL = _series_sql(
    "CAST(date_trunc('week', fecha) AS DATE)", "semana", dt.date(2023, 1, 2),
    week_start(REPORT_DATE))

STALE_PERIODS_SQL = f"""
WITH p(periodo, inicio) AS (VALUES ('anual', DATE '{dt.date(REPORT_DATE.year, 1, 1)}'),
                                   ('mensual', DATE '{month_start(REPORT_DATE)}'),
                                   ('semanal', DATE '{week_start(REPORT_DATE)}'))
SELECT p.periodo, min(s.fecha_calculo) AS fecha_minima,
       min(s.fecha_calculo) IS NULL OR min(s.fecha_calculo) < p.inicio AS recalcular
FROM p LEFT JOIN promedio_diario_operacion s ON s.periodo = p.periodo
GROUP BY p.periodo, p.inicio
"""

REGULARITY_WIDE_SQL = "SELECT gre_nombre, eot, troncal, ruta_hex, idrutaestacion, " + ", ".join(
    [f"max(CASE WHEN periodo = '{p}' AND tipo_dia = '{t}' THEN promedio END) AS promedio_{p}_{t}"
     for p in PERIOD_NAMES for t in ("lun_vie", "sab", "dom")]
    + [f"max(CASE WHEN periodo = '{p}' THEN fecha_calculo END) AS fecha_calculo_{p}"
       for p in PERIOD_NAMES]) + " FROM promedio_diario_operacion GROUP BY ALL"


def refresh_regularity_sql(as_of: dt.date) -> str:
    """Stored rows of fresh periods plus recomputed rows of stale periods."""
    from ..functions.calendar import current_period_starts
    starts = current_period_starts(as_of)
    values = ", ".join(f"('{p}', DATE '{starts[p]}')" for p in PERIOD_NAMES)
    return f"""
WITH starts(periodo, inicio) AS (VALUES {values}),
flags AS (SELECT st.periodo, min(s.fecha_calculo) IS NULL OR min(s.fecha_calculo) < st.inicio AS stale
          FROM starts st LEFT JOIN promedio_diario_operacion s ON s.periodo = st.periodo
          GROUP BY st.periodo, st.inicio),
fresh AS (SELECT s.* FROM promedio_diario_operacion s
          WHERE s.periodo NOT IN (SELECT periodo FROM flags WHERE stale)),
new AS ({route_regularity_sql(as_of)})
SELECT * FROM fresh
UNION ALL
SELECT * FROM new WHERE periodo IN (SELECT periodo FROM flags WHERE stale)
"""


REFRESH_REGULARITY_SQL = refresh_regularity_sql(REPORT_DATE)

STORED_REGULARITY_SQL = ("SELECT " + ", ".join(schemas.REGULARITY_COLUMNS)
                         + " FROM promedio_diario_operacion")
