"""Fare validation counts: per route and day, side-by-side day reports, rankings.

A validation is an event of code 4 for one of the counted fare products,
compared case-sensitively. Repeated rows count each time, as the feed
delivers them. Counts aggregate map-side first, so the one hot route never
sends its raw rows through a single shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import (day_type, event_date, event_hour, restrict_event_days,
                                  ts_literal)
from ..functions.predicates import (VALIDATION, VALIDATION_PRODUCTS, day_window,
                                    fare_validation)
from .dimensions import bounded_broadcast, null_safe_key

TS = "fechahoraevento"


def validation_rows(taps: DataFrame, event_type: int = VALIDATION,
                    products=VALIDATION_PRODUCTS) -> DataFrame:
    return taps.where(fare_validation("tipoevento", "idproducto", event_type, products))


def daily_validations(taps: DataFrame, **kw) -> DataFrame:
    """(idrutaestacion, fecha, validaciones) over the whole feed."""
    return (validation_rows(taps, **kw)
            .groupBy("idrutaestacion", event_date(TS).alias("fecha"))
            .agg(F.count(F.lit(1)).alias("validaciones")))


def hourly_validations(taps: DataFrame, **kw) -> DataFrame:
    """(idrutaestacion, fecha, hora, validaciones)."""
    return (validation_rows(taps, **kw)
            .groupBy("idrutaestacion", event_date(TS).alias("fecha"), event_hour(TS).alias("hora"))
            .agg(F.count(F.lit(1)).alias("validaciones")))


def day_column(day: dt.date) -> str:
    return f"validaciones_{day:%Y%m%d}"


def validations_by_day(taps: DataFrame, days: list[dt.date], bounds: str = "closed",
                       **kw) -> DataFrame:
    """One row per route code with a count column per day, NULL where the day has none.

    One scan serves every day: the day windows are OR-ed into the scan filter
    and each count is a conditional sum, so adding days adds no pass over the
    feed.
    """
    ts = F.col(TS)
    windows = [day_window(ts, d, bounds) for d in days]
    any_day = windows[0]
    for w in windows[1:]:
        any_day = any_day | w
    rows = validation_rows(restrict_event_days(taps, min(days), max(days)), **kw).where(any_day)
    aggs = [F.sum(F.when(w, F.lit(1))).cast("long").alias(day_column(d))
            for d, w in zip(days, windows)]
    return rows.groupBy("idrutaestacion").agg(*aggs)


def validation_report(taps: DataFrame, hierarchy: DataFrame, days: list[dt.date],
                      bounds: str = "closed", **kw) -> DataFrame:
    """Validations per route on ``days`` side by side, reconciled with the hierarchy.

    A full outer join on ``ruta_hex = idrutaestacion`` (exact, NULL matching
    NULL) keeps idle catalogued routes and uncatalogued traffic; duplicate codes
    repeat. Rows are ordered by ``coalesce(ruta_hex, idrutaestacion)``, NULLs
    last. Both sides are route-sized after aggregation.
    """
    counts = validations_by_day(taps, days, bounds, **kw).alias("v")
    h = hierarchy.select("gre_nombre", "eot", "ruta_hex").alias("h")
    joined = h.join(counts, null_safe_key(F.col("h.ruta_hex"), F.col("v.idrutaestacion")), "full")
    day_cols = [day_column(d) for d in days]
    return (joined.select("h.gre_nombre", "h.eot", "h.ruta_hex", "v.idrutaestacion",
                          *[F.col(f"v.{c}") for c in day_cols])
            .orderBy(F.coalesce("ruta_hex", "idrutaestacion").asc_nulls_last(),
                     F.col("eot").asc_nulls_last(), F.col("gre_nombre").asc_nulls_last()))


def month_validations(taps: DataFrame, first: dt.date, end: dt.date, **kw) -> DataFrame:
    """Validations per route in ``[first, end)`` by event date."""
    ts = F.col(TS)
    return (validation_rows(restrict_event_days(taps, first, end - dt.timedelta(days=1)), **kw)
            .where((ts >= ts_literal(first)) & (ts < ts_literal(end))))


def peak_hour(taps: DataFrame, first: dt.date, end: dt.date, **kw) -> DataFrame:
    """Per route, the hour of day with the most validations in ``[first, end)``.

    Ties go to the smallest hour. The per-route choice runs on the hourly
    totals (at most 24 rows per route).
    """
    hourly = (month_validations(taps, first, end, **kw)
              .groupBy("idrutaestacion", event_hour(TS).alias("hora"))
              .agg(F.count(F.lit(1)).alias("validaciones")))
    best = F.max(F.struct(F.col("validaciones"), (-F.col("hora")).alias("neg_hora")))
    return (hourly.groupBy("idrutaestacion").agg(best.alias("b"))
            .select("idrutaestacion", (-F.col("b.neg_hora")).cast("int").alias("hora"),
                    F.col("b.validaciones").alias("validaciones")))


def top_routes(taps: DataFrame, first: dt.date, end: dt.date, n: int = 10, **kw) -> DataFrame:
    """The ``n`` non-NULL route codes with the most validations in ``[first, end)``.

    Ties are broken by code ascending. Spark plans this as a top-k
    (TakeOrderedAndProject): each task keeps its best ``n`` rows.
    """
    totals = (month_validations(taps, first, end, **kw)
              .where(F.col("idrutaestacion").isNotNull())
              .groupBy("idrutaestacion").agg(F.count(F.lit(1)).alias("validaciones")))
    top = totals.orderBy(F.col("validaciones").desc(), F.col("idrutaestacion").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("validaciones").desc(),
                                              F.col("idrutaestacion").asc()))
    return top.select(rank.cast("int").alias("puesto"), "idrutaestacion", "validaciones")


def company_daily_validations(taps: DataFrame, hierarchy: DataFrame, **kw) -> DataFrame:
    """Validations per (eot, fecha), each attributed once per hierarchy row of its code.

    Counts are first reduced to (route, date), then joined to the full
    hierarchy (a code listed twice counts twice) and summed.
    """
    per_route = daily_validations(taps, **kw).alias("d")
    h = hierarchy.select("ruta_hex", "eot")
    hb = bounded_broadcast(h).alias("h")
    joined = per_route.join(hb, null_safe_key(F.col("d.idrutaestacion"), F.col("h.ruta_hex")),
                            "left")
    return (joined.groupBy(F.col("h.eot").alias("eot"), F.col("d.fecha").alias("fecha"))
            .agg(F.sum("d.validaciones").cast("long").alias("validaciones")))


def product_mix(taps: DataFrame, event_type: int = VALIDATION) -> DataFrame:
    """Rows of one event code per (route, date, product), product as stored."""
    return (taps.where(F.col("tipoevento") == event_type)
            .groupBy("idrutaestacion", event_date(TS).alias("fecha"), "idproducto")
            .agg(F.count(F.lit(1)).alias("filas")))


def riders(taps: DataFrame, event_type: int = VALIDATION,
           sketch_bits: int | None = None) -> DataFrame:
    """Distinct cards per (route, date) among events of ``event_type`` with a card.

    With ``sketch_bits`` b the count comes from a sketch of up to 2**b registers,
    which stays small for small groups (b = 12: about 1.6% standard error).
    """
    rows = taps.where((F.col("tipoevento") == event_type) & F.col("serialmediopago").isNotNull())
    agg = (F.count_distinct("serialmediopago") if sketch_bits is None else
           F.hll_sketch_estimate(F.hll_sketch_agg("serialmediopago", F.lit(sketch_bits))))
    return (rows.groupBy("idrutaestacion", event_date(TS).alias("fecha"))
            .agg(agg.cast("long").alias("tarjetas")))


def daily_validation_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each route's daily validations.

    ``percentile_approx`` returns a value from the input whose rank error is
    at most ``dias / accuracy`` positions; the sketch is merged map-side.
    """
    return (daily.groupBy("idrutaestacion")
            .agg(F.count(F.lit(1)).alias("dias"),
                 F.percentile_approx("validaciones", 0.5, accuracy).cast("long").alias("mediana"),
                 F.percentile_approx("validaciones", 0.9, accuracy).cast("long").alias("p90")))



def weekly_trend(taps: DataFrame, end_monday: dt.date, **kw) -> DataFrame:
    """Validations per route and Monday-based week before ``end_monday``, with the change from the previous week.

    A week without validations has a row with 0 where it follows a week with
    some, so that a route falling silent shows; further silent weeks have none.
    ``anterior`` is the previous week's count (NULL for the route's first week)
    and ``variacion`` the relative change (NULL when ``anterior`` is 0 or NULL).
    The window is partitioned by route over its weekly rows only, which is
    bounded by the number of weeks.
    """
    weekly = (validation_rows(taps, **kw).where(F.col(TS) < ts_literal(end_monday))
              .groupBy("idrutaestacion", event_date(TS).alias("fecha")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("idrutaestacion", F.expr("date_sub(fecha, weekday(fecha))").alias("semana"))
              .agg(F.sum("n").alias("n")))
    by_route = Window.partitionBy("idrutaestacion").orderBy("semana")
    following = F.date_add("semana", 7)
    falls_silent = ((following < F.lit(end_monday))
                    & ~F.lead("semana").over(by_route).eqNullSafe(following))
    before = (F.when(F.lag("semana").over(by_route) == F.date_sub("semana", 7), F.lag("n").over(by_route))
              .when(F.lag("semana").over(by_route).isNotNull(), F.lit(0)))
    own = F.struct("semana", F.col("n").alias("validaciones"), before.cast("long").alias("anterior"))
    silent = F.struct(following.alias("semana"), F.lit(0).cast("long").alias("validaciones"),
                      F.col("n").alias("anterior"))
    return (weekly.select("idrutaestacion", F.when(falls_silent, F.array(own, silent))
                          .otherwise(F.array(own)).alias("semanas"))
            .select("idrutaestacion", F.inline("semanas"))
            .withColumn("variacion", F.when(F.col("anterior") > 0,
                                            (F.col("validaciones") - F.col("anterior"))
                                            / F.col("anterior")).cast("double")))


def hourly_profile(taps: DataFrame, first: dt.date, end: dt.date, **kw) -> DataFrame:
    """Each route's share of its validations by hour of day, per day type, in ``[first, end)``.

    ``participacion`` is the hour's validations over the route's validations
    on that day type in the range. The share is a window sum over the hourly
    totals, which hold at most 24 rows per route and day type.
    """
    hourly = (month_validations(taps, first, end, **kw)
              .groupBy("idrutaestacion", day_type(event_date(TS)).alias("tipo_dia"),
                       event_hour(TS).alias("hora"))
              .agg(F.count(F.lit(1)).alias("validaciones")))
    per_day_type = Window.partitionBy("idrutaestacion", "tipo_dia")
    return hourly.withColumn("participacion", (F.col("validaciones")
                                               / F.sum("validaciones").over(per_day_type))
                             .cast("double"))
