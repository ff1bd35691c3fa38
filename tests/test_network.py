"""Stop alignment and travel times against exhaustive searches on small made-up networks."""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from farelens.operators import graph, network
from farelens.plans import movement
from farelens.plans import network as jobs

T = dt.datetime


def exhaustive_alignment(places: list[list[int]]) -> tuple[int, int]:
    """Most arrivals in order and fewest places left out, over all choices."""
    best = (0, 0)
    for choice in itertools.product(*[[None, *options] for options in places]):
        held = [p for p in choice if p is not None]
        if held and all(a < b for a, b in itertools.pairwise(held)):
            best = max(best, (len(held), -(held[-1] - held[0] + 1 - len(held))))
    return best[0], -best[1]


def test_alignments_match_all_choices():
    for seed in range(300):
        draw = random.Random(seed)
        places = [sorted(draw.sample(range(1, 8), draw.choice([0, 1, 1, 1, 2]))) for _ in range(draw.randrange(1, 8))]
        state = network.Alignment()
        for options in places:
            state.add(options or None)
        length, left_out = exhaustive_alignment(places)
        off_route = sum(not options for options in places)
        assert state.result() == (len(places), off_route, length, len(places) - off_route - length, left_out)


def test_runs_take_the_arrivals_around_them(spark):
    runs = spark.createDataFrame([("A", "00AA", T(2024, 1, 1, 8), T(2024, 1, 1, 9)), ("A", "00BB", T(2024, 1, 1, 9, 5), T(2024, 1, 2, 0, 30)),
                                  ("B", "00CC", T(2024, 1, 1, 8), T(2024, 1, 1, 9))], "idsam string, idrutaestacion string, inicio timestamp_ntz, fin timestamp_ntz")
    stops = spark.createDataFrame([("00aa", 1, 10), ("00AA", 3, 11), ("00aa", 3, 11), ("00aa", 7, 12), ("00aa", 9, 10), ("00bb", 1, 12)], "ruta_hex string, orden int, id_parada long")
    seen = [(T(2024, 1, 1, 7, 49), 10), (T(2024, 1, 1, 7, 50), 10), (T(2024, 1, 1, 8, 20), 12), (T(2024, 1, 1, 8, 20), 12), (T(2024, 1, 1, 8, 40), 99),
            (T(2024, 1, 1, 8, 58), 10), (T(2024, 1, 1, 9), 11), (T(2024, 1, 2, 0, 30), 12)]
    arrivals = spark.createDataFrame([("A", *row) for row in seen] + [("B", T(2024, 1, 1, 8), 10)], "idsam string, fechahora_llegada timestamp_ntz, id_parada long")
    found = {tuple(r)[1:] for r in network.align_runs(runs, arrivals, stops).collect()}
    assert found == {("00AA", T(2024, 1, 1, 8), 5, 1, 3, 1, 1), ("00BB", T(2024, 1, 1, 9, 5), 3, 2, 1, 0, 0)}


def test_alignment_on_the_shared_tables(spark, data_root):
    """Counts add up and no run is lost, whatever repeats the arrivals hold."""
    rows = jobs.route_stop_alignment(spark, f"{data_root}/sf0.001").collect()
    assert rows and len({(r.idsam, r.idrutaestacion, r.inicio) for r in rows}) == len(rows)
    assert all(r.llegadas == r.fuera_de_ruta + r.en_orden + r.fuera_de_orden and r.sin_llegada >= 0 for r in rows)


def fastest_by_queue(nodes: set, links: dict, origin: int) -> dict:
    """Dijkstra's search over places of routes, with seconds and changes as the cost."""
    best, heap, count = {}, [(0, 0, n) for n in sorted(nodes) if n[2] == origin], {}
    while heap:
        seconds, changes, node = heapq.heappop(heap)
        if node in best:
            continue
        best[node] = seconds, changes
        count[node[2]] = min(count.get(node[2], (seconds, changes)), (seconds, changes))
        for other in nodes:
            if (node, other) in links:
                heapq.heappush(heap, (seconds + links[node, other], changes, other))
            if other[2] == node[2] and other != node:
                heapq.heappush(heap, (seconds + 600, changes + 1, other))
    return count


def test_travel_times_match_a_search_place_by_place(spark):
    draw = random.Random(8)
    stops = [(i, None, draw.randrange(20_000), draw.randrange(20_000)) for i in range(14)]
    line = [(f"00{'aA'[k % 2]}{r}", k * 2 + 1, draw.randrange(16)) for r in range(5) for k in range(6)]  # stops 14 and 15 have no coordinates
    start = T(2024, 5, 1, 23, 30)
    arrivals = []
    for bus in range(40):
        now = start
        for _ in range(12):
            now += dt.timedelta(seconds=draw.choice([0, 40, 95, 300, 1800, 1801]))
            arrivals.append((f"B{bus}", now, draw.choice(line)[2]))
    arrivals += arrivals[:50]
    table = [spark.createDataFrame(arrivals, "idsam string, fechahora_llegada timestamp_ntz, id_parada long"),
             spark.createDataFrame(stops, "id_parada long, nombre string, x_m long, y_m long"),
             spark.createDataFrame(line, "ruta_hex string, orden int, id_parada long")]
    observed, places = {}, {i: (x, y) for i, _, x, y in stops}
    by_bus = {}
    for bus, when, stop in sorted(set(arrivals)):
        if bus in by_bus and 0 < (gap := int((when - by_bus[bus][0]).total_seconds())) <= 1800:
            observed.setdefault((by_bus[bus][1], stop), []).append(gap)
        by_bus[bus] = when, stop
    nodes, links = {(r.upper(), o, s) for r, o, s in line}, {}
    for a in nodes:
        for b in nodes:
            if a[0] == b[0] and b[1] == a[1] + 2:
                if gaps := sorted(observed.get((a[2], b[2]), [])):
                    links[a, b] = gaps[(len(gaps) - 1) // 2]
                elif a[2] in places and b[2] in places:
                    links[a, b] = int(((places[a[2]][0] - places[b[2]][0]) ** 2 + (places[a[2]][1] - places[b[2]][1]) ** 2) ** 0.5 / 5)
    expected = {(o, d, *cost) for o in {n[2] for n in nodes} for d, cost in fastest_by_queue(nodes, links, o).items() if d != o}
    assert {tuple(r) for r in network.travel_times(*table).collect()} == expected


def test_stop_network_of_the_shared_tables(spark, data_root):
    rows = jobs.stop_travel_times(spark, f"{data_root}/sf0.001").toPandas()
    stops = set(pq.read_table(f"{data_root}/sf0.001/paradas_ruta.parquet")["id_parada"].to_pylist())
    assert len(rows) and not rows.duplicated(["origen", "destino"]).any() and set(rows.origen) <= stops
    assert (rows.segundos >= 600 * rows.transbordos).all() and (rows.origen != rows.destino).all()


def solved_shares(trips: list[tuple[int, int, int]]) -> dict[int, float]:
    """The traveller's long-run shares from the full system of equations."""
    nodes = sorted({n for a, b, _ in trips for n in (a, b)})
    at = {n: i for i, n in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, n in trips:
        weights[at[a], at[b]] += n
    total = weights.sum(axis=1, keepdims=True)
    steps = np.where(total > 0, 0.85 * weights / np.maximum(total, 1) + 0.15 / len(nodes), 1 / len(nodes))
    equations = np.vstack([steps.T - np.eye(len(nodes)), np.ones(len(nodes))])
    return dict(zip(nodes, np.linalg.lstsq(equations, np.r_[np.zeros(len(nodes)), 1], rcond=None)[0]))


def test_importance_solves_the_equations(spark):
    """Includes links to a node itself, repeated links, a pair that only leads to each other and dead ends."""
    draw = random.Random(5)
    links = [(draw.randrange(12), draw.randrange(20), draw.randrange(1, 50)) for _ in range(40)]
    links += [(3, 3, 500), (30, 31, 1), (31, 30, 9), links[0], (7, 40, 2)]
    table = spark.createDataFrame([*links, (5, None, 9), (None, 5, 9)], "a long, b long, n long")
    found = dict(map(tuple, graph.importance(table, "a", "b", "n").collect()))
    assert found == pytest.approx(solved_shares(links), rel=1e-4) and sum(found.values()) == pytest.approx(1)
    assert graph.importance(table.limit(0), "a", "b", "n").collect() == []


def test_stop_importance_on_the_shared_tables(spark, data_root):
    trips = movement.stop_od_matrix(spark, f"{data_root}/sf0.01").where("destino IS NOT NULL").drop("tipo_dia")
    expected = solved_shares([tuple(r) for r in trips.collect()])
    assert dict(map(tuple, jobs.stop_importance(spark, f"{data_root}/sf0.01").collect())) == pytest.approx(expected, rel=1e-4)
