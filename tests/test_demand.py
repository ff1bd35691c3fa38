"""Level shifts, active riders and travel patterns against exhaustive versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pyarrow.parquet as pq

from farelens import schemas
from farelens.operators import clocks, demand
from farelens.plans import demand as jobs

from .builders import tap
from .oracle import duck


def every_segmentation(series: list[int]) -> list[tuple[int, int, float]]:
    n = len(series)
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(series)) / 2 / (n - 1)
    options = []
    for size in range(n):
        for cuts in itertools.combinations(range(1, n), size):
            parts = [series[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            options.append((sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + penalty * size, size, cuts))
    least = min(options)[0]
    _, cuts = min((size, cuts) for cost, size, cuts in options if math.isclose(cost, least, rel_tol=1e-9, abs_tol=1e-9))
    return [(a, b - a, sum(series[a:b]) / (b - a)) for a, b in itertools.pairwise([0, *cuts, n])]


def test_stretches_match_every_segmentation():
    for seed in range(120):
        draw = random.Random(seed)
        series = [draw.choice([0, 0, 50]) + draw.randrange(draw.choice([1, 4, 30])) for _ in range(9)]
        if seed % 3 == 0:
            series = [100 * (i > 4) + draw.randrange(3) for i in range(9)]
        assert demand.stretches(series) == every_segmentation(series), series
    assert demand.stretches([7] * 78) == [(0, 78, 7.0)]


def test_shift_is_dated_and_repeats_do_not_count(spark):
    """A made-up route whose validations triple in its sixth week."""
    first = dt.date(2024, 1, 1)
    rows = [tap(f"D{i}", dt.datetime(2024, 1, 1, 8) + dt.timedelta(weeks=week), ruta="00Aa", serial=str(i)) for week in range(10) for i in range(10 + 20 * (week >= 5) + week % 2)]
    taps = spark.createDataFrame(rows + rows[:30], schemas.TRANSACTIONS_WITH_UPLOAD)
    found = sorted(map(tuple, demand.demand_shifts(taps, first, 10).collect()), key=lambda r: r[1])
    assert [(r[0], r[1], r[2]) for r in found] == [("00AA", first, 5), ("00AA", dt.date(2024, 2, 5), 5)]
    assert found[0][4] is None and abs(found[1][4] - 20.2) < 1e-9


def test_active_riders_are_close_to_exact_counts(spark, sf_dir):
    exact = {(r, d): n for r, d, n in duck(sf_dir).execute(jobs.ROLLING_ROUTE_RIDERS_SQL).fetchall()}
    found = {(r.idrutaestacion, r.fecha): r.tarjetas for r in jobs.rolling_route_riders(spark, sf_dir).collect()}
    assert found.keys() == exact.keys()
    errors = [abs(found[key] - n) / n for key, n in exact.items()]
    assert sum(error <= 0.05 for error in errors) >= 0.95 * len(errors)
    assert all(abs(found[key] - n) <= 0.15 * n + 1 for key, n in exact.items())


def test_patterns_match_all_subsequences(spark, sf_dir):
    taps = {}
    for r in pq.read_table(f"{sf_dir}/c_transacciones.parquet").to_pylist():
        if r["tipoevento"] == 4 and r["idproducto"] in ("4d4f", "4553") and r["serialmediopago"] is not None and r["idrutaestacion"] is not None:
            key = r["serialmediopago"], r["fechahoraevento"]
            late = (-r["fechahoracarga"].timestamp(), r["idrutaestacion"].upper())
            taps[key] = min(taps.get(key, late), late)
    days = defaultdict(list)
    for (card, when), (_, route) in sorted(taps.items()):
        days[card, when.date()].append(route)
    holders = defaultdict(set)
    for day, routes in days.items():
        for size in range(2, min(len(routes), 4) + 1):
            for pattern in set(itertools.combinations(routes, size)):
                holders[pattern].add(day)
    cards = len({card for card, _ in days})
    expected = {p: (len({card for card, _ in held}), len(held)) for p, held in holders.items()}
    expected = {p: counts for p, counts in expected.items() if counts[0] >= 2 and counts[0] * 500 >= cards}
    found = {tuple(r.rutas): (r.tarjetas, r.dias) for r in jobs.card_travel_patterns(spark, sf_dir).collect()}
    assert {p: c for p, c in found.items() if len(p) <= 4} == expected and expected


def test_lower_median_is_exact_for_wide_values(spark):
    draw = random.Random(3)
    rows = [(f"k{draw.randrange(6)}", draw.choice([5, draw.randrange(10 ** 12), draw.randrange(200_000_000)])) for _ in range(997)] + [("one", 7), ("two", 1), ("two", 10 ** 13)]
    values = defaultdict(list)
    for key, value in rows:
        values[key].append(value)
    found = clocks.lower_median(spark.createDataFrame(rows, "k string, v long"), "k", "v").collect()
    assert {r.k: r.mediana for r in found} == {k: sorted(v)[(len(v) - 1) // 2] for k, v in values.items()}
