"""Jobs whose result plain SQL cannot state, checked against brute-force versions.

The brute-force versions collect the (small) test inputs into Python and
compute the same result directly.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farelens.operators.validations import weekly_trend
from farelens.plans import analytics, catalog, regularity, validations
from farelens.schemas import CATALOGUE_COLUMNS

from .oracle import duck, sql_rows


def _taps(sf_dir):
    return pq.read_table(f"{sf_dir}/c_transacciones.parquet").to_pylist()


def test_fleet_components_match_union_find(spark, sf_dir):
    lo, hi = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    edges = {(r["idsam"], r["idrutaestacion"]) for r in _taps(sf_dir)
             if r["tipoevento"] in (4, 8) and r["idrutaestacion"] is not None
             and r["idsam"] is not None and lo <= r["fechahoraevento"] < hi}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = defaultdict(list)
    for device, route in edges:
        by_device[device].append(route)
        find(route)
    for routes in by_device.values():
        for other in routes[1:]:
            a, b = find(routes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for route in parent:
        members[find(route)].append(route)
    expected = {r: (min(ms), len(ms)) for ms in members.values() for r in ms}
    got = {r.idrutaestacion: (r.componente, r.rutas)
           for r in analytics.route_fleet_components(spark, sf_dir).collect()}
    assert got == expected


def test_forecast_weighs_the_whole_history(spark, sf_dir):
    as_of = dt.date(2024, 7, 3)
    rows = [r for r in _taps(sf_dir) if r["fechahoraevento"].date() < as_of]
    op_days = {r["fechahoraevento"].date() for r in rows}
    counts = Counter((r["idrutaestacion"], r["fechahoraevento"].date()) for r in rows
                     if r["tipoevento"] == 4 and r["idproducto"] in ("4d4f", "4553"))
    expected = {}
    for i in range(7):
        target = as_of + dt.timedelta(days=i)
        weights = {d: 0.5 ** ((as_of - d).days / 28) for d in op_days if d.weekday() == target.weekday()}
        for route in {route for route, _ in counts}:
            expected[(route, target)] = (sum(counts[(route, d)] * w for d, w in weights.items())
                                         / sum(weights.values()))
    got = {(r.idrutaestacion, r.fecha): r.pronostico
           for r in analytics.route_demand_forecast(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) <= 0.5001e-4 for k in expected)


def test_weekly_trend_shows_a_route_falling_silent(spark):
    taps = spark.createDataFrame(
        [(4, "4d4f", "00a1", dt.datetime(2021, 3, day, 12)) for day in (1, 2, 8, 29)],
        "tipoevento int, idproducto string, idrutaestacion string, fechahoraevento timestamp_ntz")
    got = [tuple(r)[1:] for r in weekly_trend(taps, dt.date(2021, 4, 12)).orderBy("semana").collect()]
    assert got == [(dt.date(2021, 3, 1), 2, None, None), (dt.date(2021, 3, 8), 1, 2, -0.5),
                   (dt.date(2021, 3, 15), 0, 1, -1.0), (dt.date(2021, 3, 29), 1, 0, None),
                   (dt.date(2021, 4, 5), 0, 1, -1.0)]


def test_anomalies_flag_clock_faults(spark, sf_dir):
    flagged = analytics.device_anomaly_detection(spark, sf_dir)
    reasons = {(r.idsam, r.fecha): set(r.motivos) for r in flagged.collect()}
    ahead = {(r["idsam"], r["fechahoraevento"].date()) for r in _taps(sf_dir)
             if r["fechahoraevento"] > r["fechahoracarga"]}
    reset = {(r["idsam"], r["fechahoraevento"].date()) for r in _taps(sf_dir)
             if r["fechahoraevento"].year < 2020}
    assert ahead and all("reloj_adelantado" in reasons[k] for k in ahead)
    assert reset and all("reloj_reiniciado" in reasons[k] for k in reset)
    assert all(m for m in reasons.values())


def test_approx_devices_within_bounds(spark, sf_dir):
    exact = {(r.idrutaestacion, r.periodo, r.tipo_dia): (r.dispositivos, r.dias)
             for r in regularity.route_regularity(spark, sf_dir).dropDuplicates(
                 ["idrutaestacion", "periodo", "tipo_dia"]).collect()}
    approx = {(r.idrutaestacion, r.periodo, r.tipo_dia): r
              for r in regularity.approx_devices_by_route(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    close = 0
    for key, (e, dias) in exact.items():
        a = approx[key]
        assert a.dias == dias and a.promedio == a.dispositivos // dias
        assert abs(a.dispositivos - e) <= 0.15 * e + 1
        close += abs(a.dispositivos - e) <= 0.05 * e
    assert close >= 0.95 * len(exact)


def test_approx_riders_within_bounds(spark, sf_dir):
    exact = {(r.idrutaestacion, r.fecha): r.tarjetas
             for r in validations.riders_by_route_day(spark, sf_dir).collect()}
    approx = {(r.idrutaestacion, r.fecha): r.tarjetas
              for r in validations.approx_riders_by_route_day(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - e) <= 0.15 * e + 1 for k, e in exact.items())
    assert sum(abs(approx[k] - e) <= 0.05 * e for k, e in exact.items()) >= 0.95 * len(exact)


def test_quantiles_are_ranked_values(spark, sf_dir):
    daily = defaultdict(list)
    for r in validations.daily_validations_by_route(spark, sf_dir).collect():
        daily[r.idrutaestacion].append(r.validaciones)
    got = {r.idrutaestacion: r for r in
           validations.approx_daily_validation_quantiles(spark, sf_dir).collect()}
    assert got.keys() == daily.keys()
    for route, counts in daily.items():
        counts.sort()
        row = got[route]
        assert row.dias == len(counts)
        for q, v in ((0.5, row.mediana), (0.9, row.p90)):
            positions = [i + 1 for i, c in enumerate(counts) if c == v]
            tol = max(1, 0.01 * len(counts))
            assert any(abs(i - q * len(counts)) <= tol for i in positions), (route, q, v)


def _sheet_rows(sf_dir):
    """The exported sheet with text decoded the way the import cleans it."""
    table = pq.read_table(f"{sf_dir}/hoja_catalogo.parquet")
    cols = {}
    for name in table.column_names:
        col = table.column(name)
        if str(col.type) == "string":
            raw = col.cast("binary").to_pylist()
            cols[name.lower()] = [None if b is None else b.decode("utf-8", errors="ignore")
                                  for b in raw]
        else:
            cols[name.lower()] = col.to_pylist()
    return cols


def test_import_catalog_scrubs_only_bad_bytes(spark, sf_dir):
    cols = _sheet_rows(sf_dir)
    out = catalog.import_catalog(spark, sf_dir)
    assert out.columns == list(cols)
    assert dict(out.dtypes)["ruta_dec"] == "double"
    expected = Counter(zip(*cols.values()))
    got = Counter(tuple(r) for r in out.collect())
    assert got == expected


def test_revision_diff_is_multiset_difference(spark, sf_dir):
    cols = _sheet_rows(sf_dir)
    new = Counter(tuple(int(v) if c in ("ruta_dec", "id_eot_catalogo") and v is not None else v
                        for c, v in zip(CATALOGUE_COLUMNS, row))
                  for row in zip(*[cols[c] for c in CATALOGUE_COLUMNS]))
    _, old_rows = sql_rows(duck(sf_dir), "SELECT * FROM catalogo_rutas")
    old = Counter(old_rows)
    expected = Counter()
    for row, k in (new - old).items():
        expected[row + ("alta",)] += k
    for row, k in (old - new).items():
        expected[row + ("baja",)] += k
    got = Counter(tuple(r) for r in catalog.catalog_revision_diff(spark, sf_dir).collect())
    assert got == expected


def test_export_report(spark, sf_dir, tmp_path):
    report = validations.validation_report(spark, sf_dir)
    validations.export_report(report, str(tmp_path / "csv"))
    back = spark.read.option("header", True).csv(str(tmp_path / "csv"))
    assert back.columns == report.columns
    # One part file holding the rows in report order.
    import csv
    import glob
    parts = glob.glob(str(tmp_path / "csv" / "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as f:
        lines = list(csv.reader(f))[1:]
    expected = [["" if v is None else str(v) for v in r] for r in report.collect()]
    assert lines == expected
    validations.export_report(report, str(tmp_path / "por_eot"), by_company=True)
    assert spark.read.option("header", True).csv(str(tmp_path / "por_eot")) \
        .where(F.col("eot").isNotNull()).count() == report.where(F.col("eot").isNotNull()).count()


def test_anomaly_flags_match_brute_force(spark, sf_dir):
    """Every flag rule recomputed in pandas from the raw rows."""
    import math

    import pandas as pd

    df = pd.DataFrame(_taps(sf_dir))
    df = df[df["idsam"].notna()].copy()
    df["fecha"] = df["fechahoraevento"].dt.date
    df["ad"] = df["fechahoraevento"] > df["fechahoracarga"]
    per_day = df.groupby(["idsam", "fecha"]).agg(
        filas=("tipoevento", "size"), validaciones=("tipoevento", lambda s: int((s == 4).sum())),
        marcas=("tipoevento", lambda s: int((s == 8).sum())), adelantadas=("ad", "sum"))
    same_instant = df.groupby(["idsam", "fecha", "fechahoraevento"]).size() \
        .groupby(level=[0, 1]).max()
    per_day["max_mismo_instante"] = same_instant
    per_day = per_day.reset_index()

    def lower_median(values):
        ordered = sorted(values)
        return ordered[math.ceil(0.5 * len(ordered)) - 1]

    base = per_day.groupby("idsam").agg(media=("filas", "mean"), desvio=("filas", "std"),
                                        mediana=("validaciones", lower_median),
                                        dias=("filas", "size"))
    routed = df[df["idrutaestacion"].notna()].copy()
    routed["v"] = (routed["tipoevento"] == 4).astype(int)
    per_route = routed.groupby(["idsam", "fecha", "idrutaestacion"])["v"].sum().reset_index()
    per_route["tipo_dia"] = [("sab" if d.weekday() == 5 else "dom" if d.weekday() == 6
                              else "lun_vie") for d in per_route["fecha"]]
    medians = per_route.groupby(["idrutaestacion", "tipo_dia"])["v"].agg(lower_median)
    per_route = per_route.merge(medians.rename("mediana").reset_index(),
                                on=["idrutaestacion", "tipo_dia"])
    low = per_route[(per_route["mediana"] >= 20) & (per_route["v"] < 0.1 * per_route["mediana"])]
    low_days = set(zip(low["idsam"], low["fecha"]))
    expected = {}
    for row in per_day.merge(base, left_on="idsam", right_index=True).itertuples():
        z = (row.filas - row.media) / row.desvio if row.desvio and row.desvio > 0 else None
        reasons = []
        if row.adelantadas > 0:
            reasons.append("reloj_adelantado")
        if row.fecha < dt.date(2020, 1, 1):
            reasons.append("reloj_reiniciado")
        if row.filas >= 10 and row.max_mismo_instante * 2 >= row.filas:
            reasons.append("reloj_trabado")
        if row.marcas > 0 and row.validaciones == 0 and row.mediana >= 5:
            reasons.append("validador_mudo")
        if row.dias >= 7 and z is not None and abs(z) > 3:
            reasons.append("actividad_atipica")
        if (row.idsam, row.fecha) in low_days:
            reasons.append("actividad_baja_en_ruta")
        if reasons:
            expected[(row.idsam, row.fecha)] = reasons
    got = {(r.idsam, r.fecha): list(r.motivos)
           for r in analytics.device_anomaly_detection(spark, sf_dir).collect()}
    assert got == expected


def test_low_activity_on_route_is_flagged(spark, tmp_path):
    """Three made-up buses on one route; one validates far less than its peers that day."""
    from .builders import tap, write_tables
    day = dt.datetime(2024, 6, 24, 6, 0)
    rows = []
    for device, n in (("A", 30), ("B", 30), ("C", 1)):
        for i in range(n):
            rows.append(tap(device, day + dt.timedelta(minutes=7 * i), consecutivo=i, serial=str(i)))
    folder = write_tables(spark, str(tmp_path / "ruta"), rows)
    got = {(r.idsam, r.fecha): list(r.motivos)
           for r in analytics.device_anomaly_detection(spark, folder).collect()}
    assert got == {("C", dt.date(2024, 6, 24)): ["actividad_baja_en_ruta"]}
