"""Event identity: deduplication, repeated keys and conflicting copies.

The feed repeats rows: a batch stored twice repeats whole rows, re-uploads
repeat every column but the upload time, and late corrections repeat an
event with a different route. An *event* is a distinct combination of the ten
source columns (NULL equal to NULL); the upload time is not part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import event_date
from ..functions.text import event_key, upper_code
from ..schemas import EVENT_COLUMNS, UPLOAD_TIME
from .dimensions import bounded_broadcast


def dedup_events(taps: DataFrame) -> DataFrame:
    """One row per distinct event, carrying its earliest upload time.

    The shuffle is keyed by all ten columns, so no single device or route
    concentrates it; partial aggregation drops exact copies map-side.
    """
    return (taps.groupBy(*EVENT_COLUMNS)
            .agg(F.min(UPLOAD_TIME).alias(UPLOAD_TIME))
            .select(*EVENT_COLUMNS, UPLOAD_TIME))


def repeated_event_keys(taps: DataFrame) -> DataFrame:
    """Source event keys found on more than one row.

    ``evento`` is device, counter and card serial joined as text (NULL when
    any part is NULL); ``filas`` counts rows and ``variantes`` distinct events
    among them. Distinct events are counted by a first aggregation over the
    full event, so no distinct aggregate has to expand the rows.
    """
    keyed = taps.select(event_key("idsam", "consecutivoevento", "serialmediopago").alias("evento"),
                        *EVENT_COLUMNS).where(F.col("evento").isNotNull())
    per_event = keyed.groupBy("evento", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (per_event.groupBy("evento")
            .agg(F.sum("n").cast("long").alias("filas"), F.count(F.lit(1)).alias("variantes"))
            .where(F.col("filas") > 1))


def route_conflicts(taps: DataFrame) -> DataFrame:
    """(idsam, consecutivoevento) groups whose rows carry more than one route value.

    NULL counts as a value in ``rutas``; ``lista`` holds the distinct non-NULL
    codes sorted by code point (bounded by the number of route codes). Most
    events have one route: their smallest and largest code tell, and only the
    others' codes are listed.
    """
    event, route = ["idsam", "consecutivoevento"], F.col("idrutaestacion")
    rows = taps.where(F.col("idsam").isNotNull() & F.col("consecutivoevento").isNotNull())
    several = (rows.groupBy(*event)
               .agg(F.min(route).alias("_low"), F.max(route).alias("_high"),
                    F.max(route.isNull().cast("int")).alias("con_nulo"), F.count(F.lit(1)).alias("filas"))
               .where((F.col("_low") != F.col("_high")) | ((F.col("con_nulo") == 1) & F.col("_low").isNotNull()))
               .select(*event, "con_nulo", "filas"))
    lists = (rows.select(*event, "idrutaestacion").join(several, event)
             .groupBy(*event, "con_nulo", "filas").agg(F.array_sort(F.collect_set("idrutaestacion")).alias("lista")))
    return lists.select(*event, (F.size("lista") + F.col("con_nulo")).cast("long").alias("rutas"), "filas", "lista")


def recovered_routes(taps: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The likely route of events with a copy whose route is missing or not catalogued.

    ``fuente`` is ``copia`` where another copy has a known route (the one uploaded last, then the
    smallest code), and ``vecinos`` where the bus's nearest events before and after, on the same
    date, all have one route. Otherwise both columns are NULL.
    """
    event, ts = ["idsam", "consecutivoevento", "fechahoraevento"], "fechahoraevento"
    known = bounded_broadcast(catalogue.select(upper_code("ruta_hex").alias("_code")).where("_code IS NOT NULL").distinct().withColumn("_known", F.lit(True)))
    rows = (taps.select(*event, UPLOAD_TIME, upper_code("idrutaestacion").alias("_code")).join(known, "_code", "left")
            .groupBy(*event, "_code", "_known").agg(F.max(UPLOAD_TIME).alias(UPLOAD_TIME)))
    last = F.max(F.when(F.col("_known"), F.col(UPLOAD_TIME)))
    events = (rows.groupBy(*event).agg(last.alias("_last"), F.count_if(F.col("_known").isNull()).alias("_lacking")))
    own = (rows.where("_known").join(events.where("_last IS NOT NULL"), event).where(F.col(UPLOAD_TIME) == F.col("_last"))
           .groupBy(*event).agg(F.min("_code").alias("_own")))
    events = events.join(own, event, "left").withColumn("_date", event_date(ts))
    # Events at one instant are neighbours together: their smallest and largest route tell whether they agree.
    instants = events.groupBy("idsam", "_date", ts).agg(F.min("_own").alias("low"), F.max("_own").alias("high"))
    order = Window.partitionBy("idsam", "_date").orderBy(ts)
    seen = F.when(F.col("low").isNotNull(), F.struct("low", "high"))
    around = instants.select("idsam", ts, F.last(seen, True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
                             F.first(seen, True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("_after"))
    agreed = ((F.col("_before.low") == F.col("_before.high")) & (F.col("_before.low") == F.col("_after.low")) & (F.col("_after.low") == F.col("_after.high")))
    neighbour = F.when(agreed, F.col("_before.low"))
    return (events.where("_lacking > 0").join(around, ["idsam", ts])
            .select(*event, F.coalesce("_own", neighbour).alias("idrutaestacion"),
                    F.when(F.col("_own").isNotNull(), "copia").when(neighbour.isNotNull(), "vecinos").alias("fuente")))
