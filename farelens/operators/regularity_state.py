"""The stored regularity table: staleness, refresh rows and the wide view.

The stored table holds the long-form measures (one row per route, period and
day type) stamped with ``fecha_calculo``. A period is stale when none of its
rows has a computation date, or the earliest one is before the start of the
period that contains the run date (an equal date is fresh). Only stale periods
are recomputed; fresh periods keep their stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import DAY_TYPES, PERIOD_NAMES, current_period_starts
from ..schemas import REGULARITY_COLUMNS

KEY_COLUMNS = ["gre_nombre", "eot", "troncal", "ruta_hex", "idrutaestacion"]


def stale_periods(stored: DataFrame, as_of: dt.date) -> DataFrame:
    """(periodo, fecha_minima, recalcular), exactly one row per period.

    ``fecha_minima`` ignores NULL dates; an empty table gives three stale rows.
    A single global aggregation, so the result exists even for an empty input.
    """
    starts = current_period_starts(as_of)
    mins = stored.agg(*[F.min(F.when(F.col("periodo") == p, F.col("fecha_calculo"))).alias(p)
                        for p in PERIOD_NAMES])
    stack = ", ".join(f"'{p}', `{p}`" for p in PERIOD_NAMES)
    long = mins.selectExpr(f"stack({len(PERIOD_NAMES)}, {stack}) as (periodo, fecha_minima)")
    start = F.create_map(*[x for p in PERIOD_NAMES for x in (F.lit(p), F.lit(starts[p]))])
    return long.select("periodo", F.col("fecha_minima").cast("date").alias("fecha_minima"),
                       (F.col("fecha_minima").isNull()
                        | (F.col("fecha_minima") < start[F.col("periodo")])).alias("recalcular"))


def refreshed_rows(stored: DataFrame, recomputed: DataFrame, stale: list[str]) -> DataFrame:
    """Stored rows of fresh periods plus the recomputed rows of stale periods."""
    keep = stored.where(~F.col("periodo").isin(*stale)) if stale else stored
    new = recomputed.where(F.col("periodo").isin(*stale))
    return keep.select(*REGULARITY_COLUMNS).unionByName(new.select(*REGULARITY_COLUMNS))


def regularity_wide(stored: DataFrame) -> DataFrame:
    """One row per (gre_nombre, eot, troncal, ruta_hex, idrutaestacion), NULLs grouping together.

    ``promedio_P_T`` is the largest promedio among the group's rows of period P
    and day type T (NULL when none); ``fecha_calculo_P`` the latest computation
    date among its rows of period P.
    """
    measures = [F.max(F.when((F.col("periodo") == p) & (F.col("tipo_dia") == t), F.col("promedio")))
                .cast("long").alias(f"promedio_{p}_{t}")
                for p in PERIOD_NAMES for t in DAY_TYPES]
    dates = [F.max(F.when(F.col("periodo") == p, F.col("fecha_calculo"))).alias(f"fecha_calculo_{p}")
             for p in PERIOD_NAMES]
    return stored.groupBy(*KEY_COLUMNS).agg(*measures, *dates)
