"""How demand develops: level shifts, active riders and common sequences of routes."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import event_date
from ..functions.predicates import fare_validation
from ..functions.text import upper_code
from ..session import scratch_path
from .dimensions import bounded_broadcast
from .movement import CARD, ROUTE, TS, card_validations

SAME_COST = 1e-9
SKETCH_BITS = 12


def stretches(series: list[int]) -> list[tuple[int, int, float]]:
    """Start, length and mean of the stretches of constant level that fit a series at the least cost.

    The cost is the squared deviation from each stretch's mean plus a penalty per cut, three
    times the series' own noise times the logarithm of its length. Of equal costs fewer
    stretches win, then earlier cuts. The best cuts of every rest of the series are found from
    its end, with exact sums of integers.
    """
    n = len(series)
    noise = sum((b - a) ** 2 for a, b in zip(series, series[1:])) / 2 / max(1, n - 1)
    penalty = 3 * noise * math.log(n)
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)  # cost, stretches, where the second begins
    for start in range(n - 1, -1, -1):
        total = squares = 0
        chosen = None
        for end in range(start + 1, n + 1):
            total += series[end - 1]
            squares += series[end - 1] ** 2
            cost = ((end - start) * squares - total * total) / (end - start) + best[end][0] + (penalty if end < n else 0)
            option = cost, best[end][1] + 1, end
            if chosen is None or (option[1:] < chosen[1:] if math.isclose(cost, chosen[0], rel_tol=SAME_COST) else cost < chosen[0]):
                chosen = option
        best[start] = chosen
    found, start = [], 0
    while start < n:
        end = best[start][2]
        found.append((start, end - start, sum(series[start:end]) / (end - start)))
        start = end
    return found


def demand_shifts(taps: DataFrame, first_week: dt.date, weeks: int) -> DataFrame:
    """Stretches of weeks with a constant level of validations per route.

    A route's series has one number per week, so it is small however many validations it counts.
    """
    week = F.floor(F.date_diff(event_date(TS), F.lit(first_week)) / 7).cast("int")
    counts = (taps.where(fare_validation() & F.col(ROUTE).isNotNull())
              .select(upper_code(ROUTE).alias(ROUTE), "idsam", TS, CARD).distinct()
              .groupBy(ROUTE, week.alias("_week")).agg(F.count("*").alias("_n"))
              .where(F.col("_week").between(0, weeks - 1))
              .groupBy(ROUTE).agg(F.map_from_entries(F.collect_list(F.struct("_week", "_n"))).alias("_counts")))
    series = counts.select(ROUTE, F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.coalesce(F.col("_counts")[i], F.lit(0))).alias("_series"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for route, counts in zip(*(column.to_pylist() for column in batch.columns)):
                previous = None
                for start, length, mean in stretches(counts):
                    rows.append({ROUTE: route, "desde": first_week + dt.timedelta(weeks=start), "semanas": length, "media": mean,
                                 "cambio": None if previous is None else mean - previous})
                    previous = mean
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(ROUTE, pa.string()), ("desde", pa.date32()), ("semanas", pa.int32()),
                                                              ("media", pa.float64()), ("cambio", pa.float64())]))

    return series.mapInArrow(run, f"{ROUTE} string, desde date, semanas int, media double, cambio double")


def rolling_riders(taps: DataFrame, days: int = 30) -> DataFrame:
    """Distinct cards per route over the ``days`` up to every event date, estimated within a few percent.

    Each route and date has one sketch of its cards. Dates are cut into blocks as long as the
    window, which then is the end of one block and the start of the next: two running unions
    give every window, whatever its length.
    """
    number = F.unix_date("fecha")
    rows = (taps.where((F.col("tipoevento") == 4) & F.col(CARD).isNotNull())
            .select(F.struct(upper_code(ROUTE).alias(ROUTE)).alias("_route"), event_date(TS).alias("fecha"), CARD))
    daily = (rows.groupBy("_route", "fecha").agg(F.hll_sketch_agg(CARD, F.lit(SKETCH_BITS)).alias("_cards"))
             .select("_route", F.floor(number / days).alias("_block"), F.pmod(number, F.lit(days)).alias("_day"), "_cards"))
    # A route's blocks and the ones after them, every day once.
    grid = (daily.select("_route", F.explode(F.array("_block", F.col("_block") + 1)).alias("_block")).distinct()
            .withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("_cards", F.lit(None).cast("binary")))
    whole = daily.unionByName(grid).groupBy("_route", "_block", "_day").agg(F.max("_cards").alias("_cards"))
    block = Window.partitionBy("_route", "_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = whole.select("_route", "_block", "_day", F.hll_union_agg("_cards").over(block.orderBy("_day")).alias("_start"),
                        F.hll_union_agg("_cards").over(block.orderBy(F.desc("_day"))).alias("_end"))
    # The window up to a day holds its block's start and, from the day after, the end of the block before.
    both = (runs.select("_route", "_block", "_day", F.col("_start").alias("_part"))
            .unionByName(runs.where("_day > 0").select("_route", (F.col("_block") + 1).alias("_block"), (F.col("_day") - 1).alias("_day"), F.col("_end").alias("_part")))
            .groupBy("_route", "_block", "_day").agg(F.hll_sketch_estimate(F.hll_union_agg("_part")).alias("tarjetas")))
    calendar = taps.select(event_date(TS).alias("fecha")).distinct()
    return (both.withColumn("fecha", F.date_from_unix_date((F.col("_block") * days + F.col("_day")).cast("int")))
            .where("tarjetas > 0").join(bounded_broadcast(calendar), "fecha", "left_semi")
            .select(f"_route.{ROUTE}", "fecha", "tarjetas"))


def travel_patterns(taps: DataFrame, least_cards: int = 2, cards_per_pattern_card: int = 500) -> DataFrame:
    """Sequences of routes that enough cards ride within a day, other rides in between allowed.

    Patterns grow by one route at a time. A card day keeps, for each frequent pattern in it, the
    earliest ride at which the pattern is complete; only later rides can extend it. A pattern is
    at most as frequent as its parts, so rare ones are dropped at once.
    """
    spark = taps.sparkSession

    def staged(rows: DataFrame, label: str) -> DataFrame:
        path = scratch_path(spark, label)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    order = Window.partitionBy(CARD, "fecha").orderBy(TS)
    rides = card_validations(taps).select(CARD, event_date(TS).alias("fecha"), TS, F.col(ROUTE).alias("_route"))
    rides = staged(rides.withColumn("_ride", F.row_number().over(order)).drop(TS), "card-rides")
    cards = rides.select(CARD).distinct().count()

    def frequent(days: DataFrame) -> DataFrame:
        return (days.groupBy("rutas", CARD).agg(F.count("*").alias("_days")).groupBy("rutas")
                .agg(F.count("*").alias("tarjetas"), F.sum("_days").alias("dias"))
                .where((F.col("tarjetas") >= least_cards) & (F.col("tarjetas") * cards_per_pattern_card >= cards)))

    days = rides.groupBy(CARD, "fecha", F.array("_route").alias("rutas")).agg(F.min("_ride").alias("_done"))
    known = staged(frequent(days), "route-patterns")
    rides = rides.join(bounded_broadcast(known.select(F.col("rutas")[0].alias("_route"))), "_route", "left_semi")
    found = known.limit(0)
    while True:
        days = staged(days.join(bounded_broadcast(known.select("rutas")), "rutas", "left_semi"), "pattern-days")
        days = staged(days.join(rides, [CARD, "fecha"]).where(F.col("_ride") > F.col("_done"))
                      .groupBy(CARD, "fecha", F.concat("rutas", F.array("_route")).alias("rutas")).agg(F.min("_ride").alias("_done")), "pattern-days")
        known = staged(frequent(days), "route-patterns")
        if known.isEmpty():
            return found
        found = found.unionByName(known)
