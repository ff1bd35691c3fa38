"""Per-device views: daily activity, lifetime, inactivity, counter gaps, upload delay.

Groups are keyed by device (and date); a device with a large share of the feed
is reduced by partial aggregation before the shuffle, and distinct counts use
the two-phase plan keyed by (device, value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import event_date, restrict_event_days, ts_literal
from ..functions.predicates import OPERATING_EVENTS, VALIDATION, operating_event
from ..schemas import UPLOAD_TIME

TS = "fechahoraevento"
MICROS_PER_SECOND = 1_000_000


def device_daily_summary(taps: DataFrame) -> DataFrame:
    """Per (idsam, fecha): rows, validations (code 4, any product), routes, first and last event."""
    return (taps.groupBy("idsam", event_date(TS).alias("fecha"))
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.count(F.when(F.col("tipoevento") == VALIDATION, 1)).alias("validaciones"),
                 F.count_distinct("idrutaestacion").alias("rutas"),
                 F.min(TS).alias("primera"), F.max(TS).alias("ultima")))


def device_lifecycle(taps: DataFrame) -> DataFrame:
    """Per device: first and last event time, distinct event dates, rows."""
    return (taps.groupBy("idsam")
            .agg(F.min(TS).alias("primera"), F.max(TS).alias("ultima"),
                 F.count_distinct(event_date(TS)).alias("dias"),
                 F.count(F.lit(1)).alias("filas")))


def inactive_devices(taps: DataFrame, month_start: dt.date, month_end: dt.date,
                     week_start: dt.date, codes=OPERATING_EVENTS) -> DataFrame:
    """Devices operating in ``[month_start, month_end)`` but not in the week from ``week_start``.

    ``ultima`` is the device's latest operating event in the month and
    ``rutas`` its distinct non-NULL route codes there. The week may reach past the month.
    """
    ts = F.col(TS)
    week_end = week_start + dt.timedelta(days=7)
    first, end = min(month_start, week_start), max(month_end, week_end)
    rows = restrict_event_days(taps, first, end - dt.timedelta(days=1)).where(
        operating_event("tipoevento", codes) & (ts >= ts_literal(first)) & (ts < ts_literal(end)))
    in_month = (ts >= ts_literal(month_start)) & (ts < ts_literal(month_end))
    in_week = (ts >= ts_literal(week_start)) & (ts < ts_literal(week_end))
    return (rows.groupBy("idsam")
            .agg(F.max(in_week.cast("int")).alias("en_semana"),
                 F.max(F.when(in_month, F.col(TS))).alias("ultima"),
                 F.count_distinct(F.when(in_month, F.col("idrutaestacion"))).alias("rutas"))
            .where((F.col("en_semana") == 0) & F.col("ultima").isNotNull() & F.col("idsam").isNotNull())
            .select("idsam", "ultima", "rutas"))


def sequence_gaps(taps: DataFrame) -> DataFrame:
    """Per device: lowest and highest event counter, distinct counters, missing counters."""
    return (taps.where(F.col("consecutivoevento").isNotNull())
            .groupBy("idsam")
            .agg(F.min("consecutivoevento").alias("minimo"),
                 F.max("consecutivoevento").alias("maximo"),
                 F.count_distinct("consecutivoevento").alias("distintos"))
            .withColumn("faltantes",
                        F.col("maximo") - F.col("minimo") + 1 - F.col("distintos")))


def upload_delay_micros():
    return F.expr(f"timestampdiff(MICROSECOND, {TS}, {UPLOAD_TIME})")


def upload_latency(taps: DataFrame, limit_seconds: int = 24 * 3600) -> DataFrame:
    """Per device: rows, worst upload delay in whole seconds (toward zero), rows later than the limit."""
    delay = upload_delay_micros()
    return (taps.groupBy("idsam")
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.max(delay).alias("max_micros"),
                 F.count(F.when(delay > F.lit(limit_seconds * MICROS_PER_SECOND), 1))
                 .alias("filas_tardias"))
            .select("idsam", "filas",
                    F.expr(f"max_micros div {MICROS_PER_SECOND}").alias("atraso_max_seg"),
                    "filas_tardias"))
