"""Feed quality: defect counts, quarantine, clock errors, late uploads, calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_type, event_date, event_hour, restrict_event_days, ts_literal
from ..functions.predicates import OPERATING_EVENTS, VALIDATION, operating_event
from ..schemas import EVENT_COLUMNS, EVENT_DAY, UPLOAD_TIME
from .dimensions import bounded_broadcast
from .spread import tasks_for

TS = "fechahoraevento"

# Quarantine reasons.
MISSING_FIELD, CLOCK = "campo_nulo", "reloj"
REQUIRED_FIELDS = ("idsam", "fechahoraevento", "tipoevento")


def clock_skew_rows(taps: DataFrame) -> DataFrame:
    """Rows whose device time is later than the server's receipt time."""
    return taps.where(F.col(TS) > F.col(UPLOAD_TIME)).drop(EVENT_DAY)


def quarantine_reason():
    """``campo_nulo`` for a missing required field, else ``reloj`` for an impossible time."""
    missing = None
    for c in REQUIRED_FIELDS:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    return (F.when(missing, F.lit(MISSING_FIELD))
             .when(F.col(TS) > F.col(UPLOAD_TIME), F.lit(CLOCK)))


def split_quarantine(taps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with ``motivo``); together they are the input."""
    tagged = taps.drop(EVENT_DAY).withColumn("motivo", quarantine_reason())
    good = tagged.where(F.col("motivo").isNull()).drop("motivo")
    bad = tagged.where(F.col("motivo").isNotNull())
    return good, bad


def event_copies(taps: DataFrame) -> DataFrame:
    """Distinct events with ``n``, their rows, and ``tras_carga``, those dated after their upload.

    An event's rows meet in one task before they are grouped, and there are as many tasks as the
    feed needs, so no task holds more events as the feed grows.
    """
    return (taps.repartition(tasks_for(taps), "idsam", "consecutivoevento", TS).groupBy(*EVENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(TS) > F.col(UPLOAD_TIME)).alias("tras_carga")))


def quality_report(taps: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per control with the number of affected rows (repeats counted).

    Controls: filas_totales, repetidas, ruta_nula, ruta_no_catalogada,
    producto_nulo, validacion_sin_tarjeta, monto_nulo, evento_tras_carga.
    One shuffle yields the distinct events and their number of rows
    (``repetidas`` = rows - distinct events); the other controls depend on the
    event alone and add up its rows.
    """
    codes = bounded_broadcast(catalogue.where(F.col("ruta_hex").isNotNull())
                              .select(F.col("ruta_hex").alias("codigo")).distinct())
    events = event_copies(taps)
    events = events.join(codes, F.col("idrutaestacion") == F.col("codigo"), "left")
    route = F.col("idrutaestacion")
    flags = {
        "ruta_nula": route.isNull(),
        "ruta_no_catalogada": route.isNotNull() & F.col("codigo").isNull(),
        "producto_nulo": F.col("idproducto").isNull(),
        "validacion_sin_tarjeta": (F.col("tipoevento") == VALIDATION) & F.col("serialmediopago").isNull(),
        "monto_nulo": F.col("montoevento").isNull(),
    }
    totals = events.agg(
        F.sum("n").alias("filas_totales"),
        (F.sum("n") - F.count(F.lit(1))).alias("repetidas"),
        *[F.sum(F.when(cond, F.col("n"))).alias(name) for name, cond in flags.items()],
        F.sum("tras_carga").alias("evento_tras_carga"))
    order = ["filas_totales", "repetidas", *flags, "evento_tras_carga"]
    stack = ", ".join(f"'{c}', coalesce(cast(`{c}` as bigint), 0L)" for c in order)
    return totals.selectExpr(f"stack({len(order)}, {stack}) as (control, filas)")


def event_type_profile(taps: DataFrame) -> DataFrame:
    """Per (fecha, tipoevento): rows and distinct devices."""
    return (taps.groupBy(event_date(TS).alias("fecha"), "tipoevento")
            .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("idsam").alias("dispositivos")))


def operating_calendar(taps: DataFrame) -> DataFrame:
    """Every event date with any row: day type, rows and distinct devices."""
    return (taps.groupBy(event_date(TS).alias("fecha"))
            .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("idsam").alias("dispositivos"))
            .select("fecha", day_type("fecha").alias("tipo_dia"), "filas", "dispositivos"))


def late_service_rows(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Operating rows that missed their date's daily services run, per event date.

    The run for date D happens on D+1, so a row is late when it was received at
    or after D+2 00:00. ``presencias_nuevas`` counts (device, route, hour)
    tuples of D seen only among late rows. Work is reduced to presence tuples
    with an on-time flag before the per-date aggregation.
    """
    rows = taps.where(operating_event("tipoevento", codes))
    fecha = event_date(TS)
    late = F.col(UPLOAD_TIME) >= F.date_add(fecha, 2).cast("timestamp_ntz")
    per_tuple = (rows.select("idsam", "idrutaestacion", fecha.alias("fecha"),
                             event_hour(TS).alias("hora"), late.alias("tarde"))
                 .groupBy("fecha", "idsam", "idrutaestacion", "hora")
                 .agg(F.count(F.when(F.col("tarde"), 1)).alias("tardias"),
                      F.count(F.when(~F.col("tarde"), 1)).alias("a_tiempo")))
    return (per_tuple.groupBy("fecha")
            .agg(F.sum("tardias").cast("long").alias("tardias"),
                 F.count(F.when((F.col("tardias") > 0) & (F.col("a_tiempo") == 0), 1))
                 .alias("presencias_nuevas"))
            .where(F.col("tardias") > 0))


def route_missing_days(taps: DataFrame, first: dt.date, last: dt.date,
                       codes=OPERATING_EVENTS) -> DataFrame:
    """Operating days without service between a route's first and last day of service.

    Operating days are dates in ``[first, last]`` with any row; at most one
    row per calendar day, so they are broadcast. Each route's span is expanded
    into its dates with ``sequence`` (bounded by the range length), joined to
    the operating days and anti-joined with the days the route had service.
    """
    ts = F.col(TS)
    in_range = (ts >= ts_literal(first)) & (ts < ts_literal(last + dt.timedelta(days=1)))
    scoped = restrict_event_days(taps, first, last).where(in_range)
    op_days = scoped.select(event_date(TS).alias("fecha")).distinct()
    served = (scoped.where(operating_event("tipoevento", codes)
                           & F.col("idrutaestacion").isNotNull())
              .select("idrutaestacion", event_date(TS).alias("fecha")).distinct())
    spans = served.groupBy("idrutaestacion").agg(F.min("fecha").alias("primera"),
                                                 F.max("fecha").alias("ultima"))
    candidates = spans.select("idrutaestacion",
                              F.explode(F.sequence("primera", "ultima")).alias("fecha"))
    return (candidates.join(F.broadcast(op_days), "fecha")
            .join(served, ["idrutaestacion", "fecha"], "left_anti")
            .select("idrutaestacion", "fecha", day_type("fecha").alias("tipo_dia")))
