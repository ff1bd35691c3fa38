"""Service presence: which device operated which route, when.

Presence tuples are distinct by construction, so repeated input rows never
change these results. Distinct counts are computed by Spark's two-phase
distinct aggregation: the first shuffle is keyed by the group and the counted
value together, so a hot route or device does not land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_of_week, event_date, event_hour, restrict_event_days
from ..functions.predicates import OPERATING_EVENTS, operating_event, previous_day_window
from ..functions.text import upper_code
from ..schemas import SERVICE_CATALOGUE_COLUMNS
from .dimensions import MAX_BROADCAST_ROWS, attribute_routes, bounded_broadcast, null_safe_key

TS = "fechahoraevento"


def operating_rows(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Rows whose event code shows the device was operating (4 or 8 by default)."""
    return taps.where(operating_event("tipoevento", codes))


def hourly_presence(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Distinct (idsam, idrutaestacion, fecha, hora) of operating events; route as stored."""
    return (operating_rows(taps, codes)
            .select("idsam", "idrutaestacion", event_date(TS).alias("fecha"),
                    event_hour(TS).alias("hora"))
            .distinct())


def daily_presence(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Distinct (idsam, idrutaestacion, fecha, dia_semana), Sunday 0 .. Saturday 6."""
    return (operating_rows(taps, codes)
            .select("idsam", "idrutaestacion", event_date(TS).alias("fecha"))
            .distinct()
            .withColumn("dia_semana", day_of_week("fecha")))


def enrich_services(presence: DataFrame, catalogue: DataFrame,
                    extra: list[str] | None = None,
                    catalogue_is_small: bool | None = None) -> DataFrame:
    """Upper-case the route code and left-join the catalogue on upper-cased codes.

    Upper-casing happens after the distinct, so tuples whose codes differ only
    in case become equal rows and all are kept. NULL matches NULL, several
    catalogue rows repeat the tuple and no match leaves the catalogue columns
    NULL. ``extra`` presence columns are carried in front of the others.
    ``catalogue_is_small`` reuses an earlier size check of the catalogue (jobs
    that enrich many batches check once); by default it is checked here.
    """
    cat = catalogue.select(*[F.col(c) for c in SERVICE_CATALOGUE_COLUMNS if c != "ruta_hex"],
                           upper_code("ruta_hex").alias("ruta_hex"))
    if catalogue_is_small is None:
        cat = bounded_broadcast(cat)
    elif catalogue_is_small:
        cat = F.broadcast(cat)
    cat = cat.alias("c")
    p = presence.withColumn("idrutaestacion", upper_code("idrutaestacion")).alias("p")
    return (p.join(cat, null_safe_key(F.col("p.idrutaestacion"), F.col("c.ruta_hex")), "left")
             .select(*[F.col(f"p.{c}") for c in extra or []],
                     "p.idsam", "p.idrutaestacion", "p.fecha", "p.hora",
                     *[F.col(f"c.{c}") for c in SERVICE_CATALOGUE_COLUMNS]))


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def order_by_company(services: DataFrame) -> DataFrame:
    """Order by ``eot`` ascending by code point, NULLs last.

    The remaining columns are added as tie-breakers: they make the order
    deterministic and let the range partitioner split a company that holds a
    large share of the rows across several tasks.
    """
    return services.orderBy(F.col("eot").asc_nulls_last(), "idsam", "idrutaestacion",
                            "fecha", "hora", "ruta_dec", "sentido", "linea", "ramal")


def daily_services(taps: DataFrame, catalogue: DataFrame, as_of: dt.date,
                   codes=OPERATING_EVENTS, bounds: str = "closed") -> DataFrame:
    """Devices seen on each route in each hour of the day before ``as_of``.

    The time filter is a literal range on the raw timestamp, so it reaches the
    Parquet scan. See :func:`farelens.functions.predicates.previous_day_window`
    for ``bounds``.
    """
    day = (restrict_event_days(taps, as_of - dt.timedelta(days=1), as_of)
           .where(previous_day_window(F.col(TS), as_of, bounds)))
    return order_by_company(enrich_services(hourly_presence(day, codes), catalogue))


def route_daily_devices(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Distinct devices per (idrutaestacion, fecha) with operating events."""
    return (operating_rows(taps, codes)
            .groupBy("idrutaestacion", event_date(TS).alias("fecha"))
            .agg(F.count_distinct("idsam").alias("dispositivos")))


def route_hourly_devices(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Distinct devices per (idrutaestacion, fecha, hora) with operating events."""
    return (operating_rows(taps, codes)
            .groupBy("idrutaestacion", event_date(TS).alias("fecha"), event_hour(TS).alias("hora"))
            .agg(F.count_distinct("idsam").alias("dispositivos")))


def _hour_bit(hour: Column) -> Column:
    """A number with one bit set for the hour, so that OR collects hours; NULL sets none."""
    return F.coalesce(F.call_function("shiftleft", F.lit(1), hour), F.lit(0))


def route_service_span(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Per route and date: first and last operating event, hours with service, devices.

    Distinct hours are counted as the bits of one number, which keeps the plan
    to a single distinct aggregation (devices).
    """
    return (operating_rows(taps, codes)
            .groupBy("idrutaestacion", event_date(TS).alias("fecha"))
            .agg(F.min(TS).alias("primera"), F.max(TS).alias("ultima"),
                 F.bit_count(F.bit_or(_hour_bit(event_hour(TS)))).cast("long").alias("horas"),
                 F.count_distinct("idsam").alias("dispositivos")))


def multi_route_devices(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Device-days with operating events on two or more route codes (case-sensitive).

    ``lista`` is bounded by the number of route codes, not by event volume.
    """
    return (operating_rows(taps, codes)
            .where(F.col("idrutaestacion").isNotNull())
            .select("idsam", event_date(TS).alias("fecha"), "idrutaestacion").distinct()
            .groupBy("idsam", "fecha")
            .agg(F.array_sort(F.collect_list("idrutaestacion")).alias("lista"))
            .withColumn("rutas", F.size("lista").cast("long"))
            .where(F.col("rutas") >= 2)
            .select("idsam", "fecha", "rutas", "lista"))


def company_service_hours(taps: DataFrame, hierarchy: DataFrame,
                          codes=OPERATING_EVENTS) -> DataFrame:
    """Device-hours and devices per (eot, fecha), attributed through the hierarchy.

    Each operating row is attributed map-side (broadcast join) to every company
    listing its code, NULL when none. The hours of each (company, date, device)
    are the bits of one number, whose counts are then summed per company and
    date: two shuffles, none keyed by the company alone before partial
    aggregation.
    """
    rows = operating_rows(taps, codes).select(
        "idrutaestacion", "idsam", event_date(TS).alias("fecha"), event_hour(TS).alias("hora"))
    attributed = attribute_routes(rows, hierarchy, "eot")
    per_device = (attributed.where(F.col("idsam").isNotNull())
                  .groupBy("eot", "fecha", "idsam")
                  .agg(F.bit_or(_hour_bit(F.col("hora"))).alias("horas")))
    return (per_device.groupBy("eot", "fecha")
            .agg(F.sum(F.bit_count("horas")).cast("long").alias("horas_servicio"),
                 F.count(F.lit(1)).alias("dispositivos")))


def device_route_assignment(taps: DataFrame, codes=OPERATING_EVENTS) -> DataFrame:
    """Each device's main route per calendar month, by days of operation.

    For each (idsam, mes) the route code (as stored, non-NULL) with the most
    dates of operating events; ties go to the smallest code. ``dias_ruta`` is
    that route's dates, ``dias`` the device's operating dates in the month and
    ``rutas`` its distinct routes. The choice is a minimum over (-days, code) per
    device-month, so no window is needed and groups stay small.
    """
    days = (operating_rows(taps, codes)
            .where(F.col("idrutaestacion").isNotNull() & F.col("idsam").isNotNull())
            .select("idsam", "idrutaestacion", event_date(TS).alias("fecha"))
            .distinct()
            .withColumn("mes", F.trunc("fecha", "month")))
    per_route = (days.groupBy("idsam", "mes", "idrutaestacion")
                 .agg(F.count(F.lit(1)).alias("dias_ruta")))
    per_device = (days.groupBy("idsam", "mes")
                  .agg(F.count_distinct("fecha").alias("dias")))
    # The smallest (-days, code) is the route with most days, then the smallest code.
    best = (per_route.groupBy("idsam", "mes")
            .agg(F.min(F.struct((-F.col("dias_ruta")).alias("menos_dias"),
                                F.col("idrutaestacion"))).alias("b"),
                 F.count(F.lit(1)).alias("rutas")))
    return (best.join(per_device, ["idsam", "mes"])
            .select("idsam", "mes", F.col("b.idrutaestacion").alias("idrutaestacion"),
                    (-F.col("b.menos_dias")).alias("dias_ruta"), "dias", "rutas"))
