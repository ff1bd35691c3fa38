"""Device clocks: the likely true time of events stamped by a wrong one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import event_date, event_hour
from ..schemas import UPLOAD_TIME
from .movement import TS

SECOND = 1_000_000
LONGEST_DELAY = 90 * 86_400 * SECOND
BIN = 60 * SECOND


def microseconds(ts: str) -> Column:
    """Microseconds since 1970 of a time without zone."""
    minute = F.unix_date(event_date(ts)).cast("long") * 1440 + event_hour(ts) * 60 + F.minute(ts)
    return minute * BIN + (F.date_part(F.lit("SECOND"), F.col(ts)) * SECOND).cast("long")


def lower_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, mediana``: the exact median of whole numbers per key, the lower of two middle ones.

    Values are counted in bins first, and only the middle bin is sorted, so a key with most of
    the rows is never gathered in one place.
    """
    binned = rows.withColumn("_bin", F.floor(F.col(value) / BIN))
    upward, whole = Window.partitionBy(key).orderBy("_bin"), Window.partitionBy(key)
    middle = (binned.groupBy(key, "_bin").agg(F.count("*").alias("_n"))
              .select(key, "_bin", "_n", F.sum("_n").over(upward).alias("_upto"), F.floor((F.sum("_n").over(whole) + 1) / 2).alias("_rank"))
              .where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank")))
              .select(key, "_bin", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank")))
    return (binned.join(middle, [key, "_bin"]).groupBy(key, value, "_rank").agg(F.count("*").alias("_n"))
            .withColumn("_upto", F.sum("_n").over(Window.partitionBy(key).orderBy(value)))
            .where(F.col("_upto") >= F.col("_rank")).groupBy(key).agg(F.min(value).alias("mediana")))


def corrected_times(taps: DataFrame) -> DataFrame:
    """Events uploaded before they happened or more than 90 days later, with their likely true time.

    That is the upload time less the usual delay of the bus's events with a right clock, or of all
    buses' for a bus that has none; NULL if no clock is right. Copies of an event count once, as
    first uploaded.
    """
    event = ["idsam", "consecutivoevento", TS]
    events = (taps.groupBy(*event).agg(F.min(UPLOAD_TIME).alias("carga"))
              .withColumn("_delay", microseconds("carga") - microseconds(TS)))
    right = F.col("_delay").between(0, LONGEST_DELAY)
    usual = lower_median(events.where(right).select("idsam", "_delay"), "idsam", "_delay")
    everywhere = lower_median(events.where(right).select(F.lit(0).alias("_all"), "_delay"), "_all", "_delay").first()
    delay = F.coalesce("mediana", F.lit(everywhere["mediana"] if everywhere else None).cast("long"))
    back = F.make_dt_interval(secs=(F.col("_usual") / F.lit(SECOND).cast("decimal(18,0)")).cast("decimal(18,6)"))
    return (events.where(~right).join(usual, "idsam", "left").withColumn("_usual", delay)
            .select(*event, "carga", (F.col("carga") - back).alias("hora_estimada"),
                    ((F.col("_usual") - F.col("_delay")) / SECOND).alias("desfase_seg")))
