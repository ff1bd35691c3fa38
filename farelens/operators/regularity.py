"""Service regularity: buses per operating day, by route, period and day type.

For group ``r`` (a route code, company, trunk or association), period ``p``
and day type ``t``::

    dispositivos(r, p, t) = distinct devices with an operating event on r on t-days of p
    dias(p, t)            = distinct t-days of p with any transaction, system-wide
    promedio(r, p, t)     = dispositivos div dias

``promedio`` is the published measure: distinct devices over the whole period
divided by operating days, in integer arithmetic. It is not a mean of daily
counts (ten buses on all five weekdays score 2); :func:`mean_daily_devices`
gives that mean.

Plan shape: one scan filtered to the union of the period ranges feeds the
device counts, and a second, timestamp-only scan feeds the operating days.
Rows are tagged with every period they fall in (periods overlap) and counted
with a single distinct aggregation keyed by (period, day type, group, device),
so a hot route or company never funnels into one task before partial
aggregation. The day counts hold at most one row per period and day type and
are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import (Period, covering_filter, day_type, event_date, month_periods,
                                  period_labels, previous_periods, restrict_to_periods,
                                  week_start)
from ..functions.predicates import OPERATING_EVENTS, operating_event
from .dimensions import attach_hierarchy, attribute_routes

TS = "fechahoraevento"


def operating_days(taps: DataFrame, periods: list[Period],
                   label: Column | None = None) -> DataFrame:
    """(periodo, tipo_dia, dias): t-days of each period with any row of any code or route."""
    dates = (restrict_to_periods(taps, periods).where(covering_filter(F.col(TS), periods))
             .select(event_date(TS).alias("fecha")).distinct())
    if label is None:
        dates = dates.withColumn("periodo", F.explode(period_labels(F.col("fecha"), periods)))
    else:
        dates = dates.withColumn("periodo", label)
    return (dates.groupBy("periodo", day_type("fecha").alias("tipo_dia"))
            .agg(F.count(F.lit(1)).alias("dias")))


def _tag(rows: DataFrame, periods: list[Period], label: Column | None) -> DataFrame:
    if label is None:
        return rows.withColumn("periodo", F.explode(period_labels(F.col("fecha"), periods)))
    return rows.withColumn("periodo", label)


def devices_by_group(taps: DataFrame, periods: list[Period], group_cols: list[str],
                     codes=OPERATING_EVENTS, label: Column | None = None,
                     approx_rsd: float | None = None, attribute=None) -> DataFrame:
    """(periodo, tipo_dia, *group_cols, dispositivos) over operating events in ``periods``.

    ``attribute`` optionally maps each row to its group (e.g. the company of its
    route) before counting. With ``approx_rsd`` the distinct count is a
    HyperLogLog++ estimate with that relative standard deviation, which needs
    no shuffle keyed by device.
    """
    rows = (restrict_to_periods(taps, periods)
            .where(covering_filter(F.col(TS), periods) & operating_event("tipoevento", codes))
            .where(F.col("idsam").isNotNull())
            .select("idsam", "idrutaestacion", event_date(TS).alias("fecha")))
    if attribute is not None:
        rows = attribute(rows)
    tagged = _tag(rows, periods, label).withColumn("tipo_dia", day_type("fecha"))
    keys = ["periodo", "tipo_dia", *group_cols]
    if approx_rsd is not None:
        agg = F.approx_count_distinct("idsam", approx_rsd)
    else:
        agg = F.count_distinct("idsam")
    return tagged.groupBy(*keys).agg(agg.cast("long").alias("dispositivos"))


def with_day_counts(devices: DataFrame, days: DataFrame) -> DataFrame:
    """Join the (tiny) day counts and compute ``promedio = dispositivos div dias``."""
    out = devices.join(F.broadcast(days), ["periodo", "tipo_dia"])
    return out.withColumn("promedio", F.expr("dispositivos div dias"))


def route_regularity(taps: DataFrame, as_of: dt.date, hierarchy: DataFrame | None = None,
                     periods: list[str] | None = None, codes=OPERATING_EVENTS,
                     approx_rsd: float | None = None, stamp: bool = True) -> DataFrame:
    """The regularity measures per route code for the periods before ``as_of``.

    Route codes are compared as stored (case-sensitive, NULL is one route).
    With ``hierarchy`` each row carries gre_nombre, eot, troncal and ruta_hex of
    every hierarchy row whose code matches exactly (NULL matching NULL), or
    NULLs; ``fecha_calculo`` is the run date.
    """
    plist = previous_periods(as_of, tuple(periods) if periods else
                             ("anual", "mensual", "semanal"))
    devices = devices_by_group(taps, plist, ["idrutaestacion"], codes, approx_rsd=approx_rsd)
    out = with_day_counts(devices, operating_days(taps, plist)).select(
        "idrutaestacion", "periodo", "tipo_dia", "dispositivos", "dias", "promedio")
    if hierarchy is not None:
        out = attach_hierarchy(out, hierarchy)
    if stamp:
        out = out.withColumn("fecha_calculo", F.lit(as_of))
    return out


def grouped_regularity(taps: DataFrame, hierarchy: DataFrame, group_col: str,
                       as_of: dt.date, codes=OPERATING_EVENTS) -> DataFrame:
    """Regularity per company (``eot``), trunk (``troncal``) or association (``gre_nombre``).

    Each operating row is attributed to every distinct group value listed for
    its code (NULL when the code is not in the hierarchy); a device counts once
    per group however many of the group's routes it served.
    """
    plist = previous_periods(as_of)
    devices = devices_by_group(
        taps, plist, [group_col], codes,
        attribute=lambda rows: attribute_routes(rows, hierarchy, group_col))
    return with_day_counts(devices, operating_days(taps, plist)).select(
        group_col, "periodo", "tipo_dia", "dispositivos", "dias", "promedio")


def monthly_series(taps: DataFrame, first_month: dt.date, last_month: dt.date,
                   codes=OPERATING_EVENTS) -> DataFrame:
    """The measure for every calendar month in ``[first_month, last_month]`` and day type."""
    plist = month_periods(first_month, last_month)
    label = F.trunc(F.col("fecha"), "month")
    devices = devices_by_group(taps, plist, ["idrutaestacion"], codes, label=label)
    out = with_day_counts(devices, operating_days(taps, plist, label=label))
    return out.select(F.col("periodo").alias("mes"), "tipo_dia", "idrutaestacion",
                      "dispositivos", "dias", "promedio")


def weekly_series(taps: DataFrame, first_monday: dt.date, last_monday: dt.date,
                  codes=OPERATING_EVENTS) -> DataFrame:
    """The measure for every Monday-based week starting in ``[first_monday, last_monday]``."""
    first = week_start(first_monday)
    if first < first_monday:
        first += dt.timedelta(days=7)
    plist = [Period("weeks", first, week_start(last_monday) + dt.timedelta(days=7))]
    label = F.expr("date_sub(fecha, (dayofweek(fecha) + 5) % 7)")
    devices = devices_by_group(taps, plist, ["idrutaestacion"], codes, label=label)
    out = with_day_counts(devices, operating_days(taps, plist, label=label))
    return out.select(F.col("periodo").alias("semana"), "tipo_dia", "idrutaestacion",
                      "dispositivos", "dias", "promedio")


def mean_daily_devices(taps: DataFrame, as_of: dt.date, codes=OPERATING_EVENTS) -> DataFrame:
    """True mean of daily distinct devices per route, period and day type.

    ``media`` sums each date's distinct devices over the period's t-dates and
    divides by ``dias``; dates without service add zero.
    """
    plist = previous_periods(as_of)
    daily = (restrict_to_periods(taps, plist)
             .where(covering_filter(F.col(TS), plist) & operating_event("tipoevento", codes))
             .groupBy("idrutaestacion", event_date(TS).alias("fecha"))
             .agg(F.count_distinct("idsam").alias("n")))
    per_period = (_tag(daily, plist, None).withColumn("tipo_dia", day_type("fecha"))
                  .groupBy("idrutaestacion", "periodo", "tipo_dia")
                  .agg(F.sum("n").alias("total")))
    return (per_period.join(F.broadcast(operating_days(taps, plist)), ["periodo", "tipo_dia"])
            .select("idrutaestacion", "periodo", "tipo_dia", "dias",
                    (F.col("total") / F.col("dias")).cast("double").alias("media")))


def service_variability(taps: DataFrame, as_of: dt.date, codes=OPERATING_EVENTS) -> DataFrame:
    """How steady each route's daily service is, per period and day type.

    Over the ``dias`` operating t-days of period p, with a route's daily
    distinct devices n_d (zero on days without service): ``media`` = mean of
    n_d, ``desvio`` = population standard deviation, ``cv`` = desvio / media.
    Days without service add only to the divisor, so no zero rows are built:
    the sums of n_d and n_d squared over served days suffice.
    """
    plist = previous_periods(as_of)
    daily = (restrict_to_periods(taps, plist)
             .where(covering_filter(F.col(TS), plist) & operating_event("tipoevento", codes))
             .groupBy("idrutaestacion", event_date(TS).alias("fecha"))
             .agg(F.count_distinct("idsam").alias("n")))
    sums = (_tag(daily, plist, None).withColumn("tipo_dia", day_type("fecha"))
            .groupBy("idrutaestacion", "periodo", "tipo_dia")
            .agg(F.count(F.lit(1)).alias("dias_con_servicio"), F.sum("n").alias("s1"),
                 F.sum(F.col("n") * F.col("n")).alias("s2")))
    out = sums.join(F.broadcast(operating_days(taps, plist)), ["periodo", "tipo_dia"])
    media = F.col("s1") / F.col("dias")
    desvio = F.sqrt(F.greatest(F.col("s2") / F.col("dias") - media * media, F.lit(0.0)))
    return out.select("idrutaestacion", "periodo", "tipo_dia", "dias", "dias_con_servicio",
                      media.cast("double").alias("media"), desvio.cast("double").alias("desvio"),
                      F.when(media > 0, desvio / media).cast("double").alias("cv"))
