"""Demand forecast: next days' validations per route from the same weekdays of the history.

The forecast of a route and date is the weighted mean of the route's daily
validations on all earlier operating days of that weekday. A day's weight
halves with every ``half_life_weeks`` of age, so recent demand decides and a
route that has been quiet for long fades out instead of disappearing. Everything
after the first aggregation works on one row per route and date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_of_week, day_type, event_date, ts_literal
from .validations import daily_validations

TS = "fechahoraevento"


def weekday_mean_forecast(taps: DataFrame, as_of: dt.date, half_life_weeks: float = 4.0,
                          horizon_days: int = 7) -> DataFrame:
    """(idrutaestacion, fecha, tipo_dia, pronostico, semanas) for ``as_of .. as_of + horizon - 1``.

    ``semanas`` is the number of operating days of that weekday before
    ``as_of``; operating days without validations count as zero, and the
    forecast is 0 where there are none. Every route with an earlier validation
    is forecast, to four decimals; NULL route codes are one route.
    """
    def weight(day: Column) -> Column:
        return F.pow(F.lit(0.5), F.datediff(F.lit(as_of), day) / F.lit(7.0 * half_life_weeks))

    history = taps.where(F.col(TS) < ts_literal(as_of))
    # At most seven rows.
    per_weekday = (history.select(event_date(TS).alias("fecha")).distinct()
                   .groupBy(day_of_week("fecha").alias("dow"))
                   .agg(F.count(F.lit(1)).alias("semanas"), F.sum(weight(F.col("fecha"))).alias("peso")))
    dates = F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon_days - 1)))
    # Each daily count goes to the target dates of its weekday, and as 0 to the others.
    totals = (daily_validations(history)
              .select("idrutaestacion", F.explode(dates).alias("objetivo"), F.col("fecha").alias("dia"),
                      "validaciones")
              .groupBy("idrutaestacion", F.col("objetivo").alias("fecha"))
              .agg(F.sum(F.when(day_of_week("dia") == day_of_week("objetivo"),
                                F.col("validaciones") * weight(F.col("dia"))).otherwise(0.0)).alias("total"))
              .withColumn("dow", day_of_week("fecha")))
    return (totals.join(F.broadcast(per_weekday), "dow", "left")
            .select("idrutaestacion", "fecha", day_type(F.col("fecha")).alias("tipo_dia"),
                    F.round(F.coalesce(F.col("total") / F.col("peso"), F.lit(0.0)), 4).alias("pronostico"),
                    F.coalesce("semanas", F.lit(0)).cast("long").alias("semanas")))
