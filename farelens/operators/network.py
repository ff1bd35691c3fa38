"""Buses and riders on the stop network: runs against their route's stops, and fastest trips.

The network (stops and the order routes serve them in) is fixed and small; arrivals grow. They
are matched with runs in short time slots and reduced to one time per link before any search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import event_date, event_hour
from ..functions.text import upper_code
from ..functions.predicates import fare_validation
from .clocks import SECOND, microseconds
from .dimensions import bounded_broadcast
from .movement import CARD, ROUTE, TS, minutes, place_at_stops, with_previous
from .spread import tasks_for

ARRIVAL = "fechahora_llegada"
# Largest network whose links are sent to every task.
MAX_NETWORK_STOPS = 200_000
ORIGINS_PER_BLOCK = 64


def route_positions(route_stops: DataFrame) -> DataFrame:
    """Distinct ``idrutaestacion`` (upper case), ``orden``, ``id_parada`` and ``_place``: the rank of ``orden`` on its route."""
    order = Window.partitionBy(ROUTE).orderBy("orden")
    return (route_stops.select(upper_code("ruta_hex").alias(ROUTE), "orden", "id_parada").distinct()
            .withColumn("_place", F.dense_rank().over(order)))


def run_arrivals(runs: DataFrame, arrivals: DataFrame, lead_minutes: int, tasks: int) -> DataFrame:
    """Distinct arrivals of each run's bus from some minutes before its start to its end; runs may share them."""
    def slot(ts) -> F.Column:
        return F.floor((F.unix_date(event_date(ts)) * 1440 + event_hour(ts) * 60 + F.minute(ts)) / lead_minutes)

    begin = F.col("inicio") - minutes(lead_minutes)
    spans = (runs.select("idsam", ROUTE, "inicio", "fin", begin.alias("_begin"))
             .withColumn("_slot", F.explode(F.sequence(slot("_begin"), slot("fin")))).repartition(tasks, "idsam", "_slot"))
    seen = (arrivals.select("idsam", ARRIVAL, "id_parada").distinct()
            .withColumn("_slot", slot(ARRIVAL)).repartition(tasks, "idsam", "_slot"))
    return (seen.join(spans, ["idsam", "_slot"]).where(F.col(ARRIVAL).between(F.col("_begin"), F.col("fin")))
            .select("idsam", ROUTE, "inicio", ARRIVAL, "id_parada"))


class Alignment:
    """The longest alignment of one run so far, fed with the places of each arrival in time order.

    ``ends[p]`` codes the best alignment that ends at place ``p``: most arrivals, then the latest
    first place. It grows with the route, not with the run.
    """

    STEP = 1 << 32

    def __init__(self) -> None:
        self.arrivals = self.off_route = 0
        self.ends: list[int] = [0]

    def add(self, places: list[int] | None) -> None:
        self.arrivals += 1
        if not places:
            self.off_route += 1
            return
        self.ends.extend([0] * (max(places) + 1 - len(self.ends)))
        found = [(place, max(self.ends[:place])) for place in places]
        for place, before in found:
            self.ends[place] = max(self.ends[place], (before or place) + self.STEP)

    def result(self) -> tuple[int, int, int, int, int]:
        length = max(self.ends) // self.STEP
        left_out = min((place - end % self.STEP + 1 - length for place, end in enumerate(self.ends) if end // self.STEP == length), default=0) if length else 0
        return self.arrivals, self.off_route, length, self.arrivals - self.off_route - length, left_out


def align_runs(runs: DataFrame, arrivals: DataFrame, route_stops: DataFrame, lead_minutes: int = 10) -> DataFrame:
    """Arrivals of each run in the stop order of its route, out of it and off the route, and stops left out.

    A run's arrivals stream through one task in time order; only the state of its alignment is kept.
    """
    line = route_positions(route_stops)
    places = line.groupBy(ROUTE, "id_parada").agg(F.array_sort(F.collect_set("_place")).alias("_places"))
    served = runs.join(bounded_broadcast(line.select(ROUTE).distinct()), ROUTE, "left_semi")
    key = ["idsam", ROUTE, "inicio"]
    tasks = tasks_for(arrivals)
    rows = (run_arrivals(served, arrivals, lead_minutes, tasks).join(bounded_broadcast(places), [ROUTE, "id_parada"], "left")
            .repartition(tasks, *key).sortWithinPartitions(*key, ARRIVAL, "id_parada").select(*key, "_places"))
    schema = rows.select(*key).schema
    for name in ("llegadas", "fuera_de_ruta", "en_orden", "fuera_de_orden", "sin_llegada"):
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, Alignment(), []
        names = [f.name for f in schema]
        for batch in batches:
            kinds = [*batch.schema.types[:3], *[pa.int64()] * 5]
            for *own, places in zip(*(column.to_pylist() for column in batch.columns)):
                if own != current:
                    if current:
                        done.append((*current, *state.result()))
                    current, state = own, Alignment()
                state.add(places)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*done), kinds)], names=names)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c], kind) for c, kind in zip((*current, *state.result()), kinds)], names=names)

    return rows.mapInArrow(run, schema)


def link_times(arrivals: DataFrame, stops: DataFrame, links: DataFrame, limit_minutes: int = 30, metres_per_second: float = 5.0) -> DataFrame:
    """Whole seconds from ``desde`` to ``hasta`` for pairs of stops that follow each other on a route.

    The lower median of the buses' times between them, or else the straight-line distance at a
    set speed. Pairs with neither are left out.
    """
    pairs = links.select("desde", "hasta").distinct()
    visits = arrivals.select("idsam", F.col(ARRIVAL).alias(TS), "id_parada").distinct()
    gap = F.col(TS) - F.col(f"anterior.{TS}")
    seconds = F.date_part(F.lit("HOUR"), "_gap") * 3600 + F.date_part(F.lit("MINUTE"), "_gap") * 60 + F.floor(F.date_part(F.lit("SECOND"), "_gap"))
    observed = (with_previous(visits, "idsam", "id_parada")
                .where((F.col(TS) > F.col(f"anterior.{TS}")) & (F.col(TS) <= F.col(f"anterior.{TS}") + minutes(limit_minutes)))
                .select(F.col("anterior.id_parada").alias("desde"), F.col("id_parada").alias("hasta"), gap.alias("_gap"))
                .join(bounded_broadcast(pairs), ["desde", "hasta"], "left_semi")
                .select("desde", "hasta", seconds.cast("long").alias("_s"))
                .groupBy("desde", "hasta").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _s)").cast("long").alias("_observed")))
    ends = [stops.groupBy(F.col("id_parada").alias(c)).agg(F.min(F.struct("x_m", "y_m")).alias(f"_{c}")) for c in ("desde", "hasta")]
    across, up = (F.col(f"_desde.{c}") - F.col(f"_hasta.{c}") for c in ("x_m", "y_m"))
    straight = F.floor(F.sqrt(across * across + up * up) / metres_per_second)
    return (pairs.join(observed, ["desde", "hasta"], "left").join(ends[0], "desde", "left").join(ends[1], "hasta", "left")
            .select("desde", "hasta", F.coalesce("_observed", straight).cast("long").alias("segundos")).where("segundos IS NOT NULL"))


class Network:
    """Places of all routes and the timed links between them, for searches from many stops at once.

    A cost holds seconds and changes in one number, so that the smallest cost is the fastest trip
    and, among equally fast ones, the one with fewest changes.
    """

    SECOND, NONE = 1 << 20, 1 << 62

    def __init__(self, places: np.ndarray, levels: np.ndarray, links: np.ndarray, change_seconds: int) -> None:
        self.stops, self.stop = np.unique(places, return_inverse=True)
        self.order = np.argsort(self.stop, kind="stable")
        self.first = np.searchsorted(self.stop[self.order], np.arange(len(self.stops)))
        self.links = [links[levels[links[:, 0]] == level] for level in range(1, levels.max(initial=0) + 1)]
        self.change = change_seconds * self.SECOND + 1

    def fastest(self, origins: np.ndarray) -> np.ndarray:
        """Cost from every origin (an index into ``stops``) to every stop: one column per origin."""
        cost = np.where(self.stop[:, None] == origins, 0, self.NONE)
        best = None
        while True:
            for links in self.links:  # ride every route from its first stop to its last
                np.minimum.at(cost, links[:, 1], np.minimum(cost[links[:, 0]] + links[:, 2:] * self.SECOND, self.NONE))
            reached = np.minimum.reduceat(cost[self.order], self.first, axis=0)
            if best is not None and (reached == best).all():
                return reached
            best = reached
            cost = np.minimum(cost, np.minimum(reached + self.change, self.NONE)[self.stop])


def travel_times(arrivals: DataFrame, stops: DataFrame, route_stops: DataFrame, change_seconds: int = 600) -> DataFrame:
    """Fastest trip between every two stops, changes of route included, and its fewest changes.

    Tasks search from blocks of stops; each relaxes all routes at once until no trip gets faster.
    """
    line = route_positions(route_stops)
    nodes = line.orderBy(ROUTE, "orden", "id_parada").limit(MAX_NETWORK_STOPS + 1).toPandas()
    if len(nodes) > MAX_NETWORK_STOPS:
        raise ValueError(f"the network has more than {MAX_NETWORK_STOPS} stops on its routes")
    following = line.select(ROUTE, (F.col("_place") - 1).alias("_place"), F.col("id_parada").alias("hasta"))
    pairs = line.withColumnRenamed("id_parada", "desde").join(following, [ROUTE, "_place"])
    timed = pairs.join(link_times(arrivals, stops, pairs), ["desde", "hasta"]).select(ROUTE, "_place", "desde", "hasta", "segundos").collect()
    index = {key: i for i, key in enumerate(zip(nodes[ROUTE], nodes["_place"], nodes["id_parada"]))}
    links = np.array([(index[r[ROUTE], r["_place"], r["desde"]], index[r[ROUTE], r["_place"] + 1, r["hasta"]], r["segundos"]) for r in timed], np.int64)
    network = Network(nodes["id_parada"].to_numpy(), nodes["_place"].to_numpy(), links.reshape(-1, 3), change_seconds)
    spark = arrivals.sparkSession
    shared = spark.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for begin in range(0, batch.num_rows, ORIGINS_PER_BLOCK):
                origins = batch.column(0).to_numpy()[begin:begin + ORIGINS_PER_BLOCK]
                cost = net.fastest(origins)
                to, column = np.nonzero((cost < net.NONE) & (np.arange(len(net.stops))[:, None] != origins))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(net.stops[origins[column]]), pa.array(net.stops[to]), pa.array(cost[to, column] // net.SECOND),
                     pa.array(cost[to, column] % net.SECOND, pa.int32())], names=["origen", "destino", "segundos", "transbordos"])

    blocks = max(1, len(network.stops) // ORIGINS_PER_BLOCK)
    return spark.range(0, len(network.stops), 1, blocks).mapInArrow(run, "origen long, destino long, segundos long, transbordos int")


def impossible_travel(taps: DataFrame, arrivals: DataFrame, stops: DataFrame, metres_per_second: float = 25.0) -> DataFrame:
    """Successive boardings of one card on two buses at stops too far apart for the time between them."""
    places = stops.groupBy("id_parada").agg(F.min(F.struct("x_m", "y_m")).alias("_place"))
    boardings = taps.where(fare_validation() & F.col(CARD).isNotNull()).select("idsam", TS, CARD).distinct()
    placed = (place_at_stops(boardings, arrivals).join(bounded_broadcast(places), "id_parada")
              .select(CARD, TS, F.struct("idsam", "id_parada", "_place").alias("_at")))
    steps = (with_previous(placed, CARD, "_at").where("anterior IS NOT NULL")
             .select(CARD, F.col(f"anterior.{TS}").alias("hora_1"), F.col("anterior._at").alias("_from"), F.col(TS).alias("hora_2"), "_at"))
    across, up = (F.col(f"_at._place.{c}") - F.col(f"_from._place.{c}") for c in ("x_m", "y_m"))
    return (steps.withColumn("metros", F.sqrt((across * across + up * up).cast("double")))
            .where((F.col("_from.idsam") != F.col("_at.idsam"))
                   & (F.col("metros") > metres_per_second * (microseconds("hora_2") - microseconds("hora_1")) / SECOND))
            .select(CARD, "hora_1", F.col("_from.idsam").alias("idsam_1"), F.col("_from.id_parada").alias("parada_1"),
                    "hora_2", F.col("_at.idsam").alias("idsam_2"), F.col("_at.id_parada").alias("parada_2"), "metros"))
