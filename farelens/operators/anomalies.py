"""Device-day anomaly flags: clock faults, silent validators and unusual activity.

Each device-day gets activity features, which are compared with the same
device's usual behaviour over the history (mean and standard deviation of its
daily rows) and with its route's usual validations per device. Flags:

* ``reloj_adelantado``: events dated after the server received them.
* ``reloj_reiniciado``: events dated before ``min_valid`` (a reset clock).
* ``reloj_trabado``: at least ``stuck_min_rows`` rows and at least half of
  them share one timestamp (a stuck clock).
* ``validador_mudo``: operating marks but no validation on a day, from a
  device whose usual day has at least ``silent_min_validations``.
* ``actividad_atipica``: rows more than ``z_limit`` standard deviations from
  the device's mean, given at least ``min_days`` days of history.
* ``actividad_baja_en_ruta``: on some route, the device's validations that
  day are below ``route_low_share`` of the route's median device-day on that
  day type, where that median is at least ``route_min_median``.

Features are aggregated per device-day, dealt over as many tasks as the feed
needs. Device baselines are windows over a device's days, so the features are
computed once. Route baselines hold one row per route and day type; adaptive
execution broadcasts them when small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_type, event_date
from ..functions.predicates import VALIDATION
from ..schemas import UPLOAD_TIME
from .spread import tasks_for

TS = "fechahoraevento"
OPERATING_MARK = 8


def device_day_features(taps: DataFrame, tasks: int) -> DataFrame:
    per_instant = (taps.select("idsam", event_date(TS).alias("fecha"), TS, "tipoevento", UPLOAD_TIME)
                   .repartition(tasks, "idsam", "fecha").groupBy("idsam", "fecha", TS)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(F.col("tipoevento") == VALIDATION, 1)).alias("v"),
                        F.count(F.when(F.col("tipoevento") == OPERATING_MARK, 1)).alias("o"),
                        F.count(F.when(F.col(TS) > F.col(UPLOAD_TIME), 1)).alias("ad")))
    return (per_instant.groupBy("idsam", "fecha")
            .agg(F.sum("n").alias("filas"), F.sum("v").alias("validaciones"),
                 F.sum("o").alias("marcas"), F.sum("ad").alias("adelantadas"),
                 F.max("n").alias("max_mismo_instante")))


def low_on_route(taps: DataFrame, low_share: float = 0.1,
                 min_median: float = 20.0) -> DataFrame:
    """(idsam, fecha) pairs with a route where the device validated far less than usual.

    Usual is the route's median of device-day validations on that day type
    (a mergeable quantile sketch per route and day type).
    """
    per_route = (taps.where(F.col("idsam").isNotNull() & F.col("idrutaestacion").isNotNull())
                 .groupBy("idsam", event_date(TS).alias("fecha"), "idrutaestacion")
                 .agg(F.count(F.when(F.col("tipoevento") == VALIDATION, 1)).alias("v"))
                 .withColumn("tipo_dia", day_type("fecha")))
    medians = (per_route.groupBy("idrutaestacion", "tipo_dia")
               .agg(F.expr("percentile_approx(v, 0.5)").alias("mediana_ruta")))
    return (per_route.join(medians, ["idrutaestacion", "tipo_dia"])
            .where((F.col("mediana_ruta") >= min_median)
                   & (F.col("v") < F.lit(low_share) * F.col("mediana_ruta")))
            .select("idsam", "fecha").distinct()
            .withColumn("baja_en_ruta", F.lit(True)))


def flag_device_days(taps: DataFrame, min_valid: dt.date = dt.date(2020, 1, 1),
                     z_limit: float = 3.0, min_days: int = 7, stuck_min_rows: int = 10,
                     silent_min_validations: float = 5.0, route_low_share: float = 0.1,
                     route_min_median: float = 20.0) -> DataFrame:
    """Device-days with at least one flag, with their features, z-score and reasons."""
    tasks = tasks_for(taps)
    history = Window.partitionBy("idsam")
    joined = (device_day_features(taps.where(F.col("idsam").isNotNull()), tasks)
              .join(low_on_route(taps, route_low_share, route_min_median),
                    ["idsam", "fecha"], "left")
              .repartition(tasks, "idsam")
              .withColumns({"media_filas": F.avg("filas").over(history),
                            "desvio_filas": F.stddev_samp("filas").over(history),
                            "mediana_validaciones": F.percentile_approx("validaciones", 0.5).over(history),
                            "dias_historia": F.count(F.lit(1)).over(history)}))
    z = F.when(F.col("desvio_filas") > 0,
               (F.col("filas") - F.col("media_filas")) / F.col("desvio_filas"))
    reasons = F.array(
        F.when(F.col("adelantadas") > 0, F.lit("reloj_adelantado")),
        F.when(F.col("fecha") < F.lit(min_valid), F.lit("reloj_reiniciado")),
        F.when((F.col("filas") >= stuck_min_rows)
               & (F.col("max_mismo_instante") * 2 >= F.col("filas")), F.lit("reloj_trabado")),
        F.when((F.col("marcas") > 0) & (F.col("validaciones") == 0)
               & (F.col("mediana_validaciones") >= silent_min_validations),
               F.lit("validador_mudo")),
        F.when((F.col("dias_historia") >= min_days) & (F.abs(z) > z_limit),
               F.lit("actividad_atipica")),
        F.when(F.col("baja_en_ruta"), F.lit("actividad_baja_en_ruta")))
    return (joined.select("idsam", "fecha", "filas", "validaciones", "marcas",
                          z.cast("double").alias("z_filas"),
                          F.filter(reasons, lambda r: r.isNotNull()).alias("motivos"))
            .where(F.size("motivos") > 0))
