"""The reports on twelve hand-built taps that reach every edge case.

Covers repeated rows, an event at exactly midnight, the last second of a day,
a NULL route, a code whose catalogue entry differs in case, an uncatalogued
code, an excluded product and overlapping periods.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens.functions.text import event_key, lowercase_columns, scrub_utf8
from farelens.operators.regularity_state import stale_periods
from farelens.plans import regularity, services, validations
from farelens.schemas import REGULARITY

from .builders import (EXAMPLE_ASSOCIATIONS, EXAMPLE_CATALOGUE, EXAMPLE_COMPANIES, EXAMPLE_TAPS,
                       example_tables, write_tables)

D = dt.date


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return example_tables(spark, str(tmp_path_factory.mktemp("example")))


def test_daily_services(spark, example):
    rows = services.daily_services(spark, example, as_of=D(2024, 6, 25)).collect()
    got = sorted((r.idsam, r.idrutaestacion, r.fecha, r.hora, r.eot) for r in rows)
    assert got == [("A", "00AA", D(2024, 6, 24), 8, "Alfa"), ("A", "00AA", D(2024, 6, 25), 0, "Alfa"),
                   ("B", "00AA", D(2024, 6, 24), 8, "Alfa"), ("C", "00AA", D(2024, 6, 24), 23, "Alfa"),
                   ("D", None, D(2024, 6, 24), 9, "Beta")]


def test_daily_services_half_open(spark, example):
    rows = services.daily_services_half_open(spark, example, as_of=D(2024, 6, 25)).collect()
    assert ("A", D(2024, 6, 25)) not in {(r.idsam, r.fecha) for r in rows}
    assert len(rows) == 4


def test_validation_report(spark, example):
    rows = validations.validation_report(spark, example).collect()
    got = [(r.eot, r.ruta_hex, r.idrutaestacion, r.validaciones_20240624,
            r.validaciones_20240629, r.validaciones_20240630) for r in rows]
    assert got == [("Beta", "00BB", None, None, None, None),
                   ("Alfa", "00aa", "00aa", 2, None, None),
                   (None, None, "00bb", None, 1, None),
                   ("Alfa", "00cc", None, None, None, None),
                   (None, None, "00ff", None, None, 1),
                   ("Beta", None, None, 1, None, None)]


def test_validation_report_half_open_counts_last_second(spark, example):
    rows = validations.validation_report_half_open(spark, example).collect()
    aa = [r for r in rows if r.idrutaestacion == "00aa"]
    assert aa[0].validaciones_20240624 == 3


def test_route_regularity(spark, example):
    rows = regularity.route_regularity(spark, example, as_of=D(2024, 7, 3)).collect()
    got = sorted(((r.periodo, r.tipo_dia, r.idrutaestacion or "", r.dispositivos, r.dias,
                   r.promedio, r.eot or "") for r in rows))
    expected = sorted([
        ("anual", "lun_vie", "00aa", 1, 1, 1, "Alfa"),
        ("mensual", "lun_vie", "00aa", 3, 4, 0, "Alfa"),
        ("mensual", "lun_vie", "00bb", 1, 4, 0, ""),
        ("mensual", "lun_vie", "", 1, 4, 0, "Beta"),
        ("mensual", "sab", "00bb", 1, 1, 1, ""),
        ("mensual", "dom", "00bb", 1, 1, 1, ""),
        ("mensual", "dom", "00ff", 1, 1, 1, ""),
        ("semanal", "lun_vie", "00aa", 3, 3, 1, "Alfa"),
        ("semanal", "lun_vie", "", 1, 3, 0, "Beta"),
        ("semanal", "sab", "00bb", 1, 1, 1, ""),
        ("semanal", "dom", "00bb", 1, 1, 1, ""),
        ("semanal", "dom", "00ff", 1, 1, 1, ""),
    ])
    assert got == expected
    assert {r.fecha_calculo for r in rows} == {D(2024, 7, 3)}


def test_repeating_input_changes_nothing(spark, example, tmp_path):
    """Duplicating every row leaves services and regularity unchanged and doubles counts."""
    doubled = write_tables(spark, str(tmp_path / "doubled"), EXAMPLE_TAPS * 2, EXAMPLE_CATALOGUE,
                           EXAMPLE_COMPANIES, EXAMPLE_ASSOCIATIONS)
    as_of = D(2024, 6, 25)
    a = services.daily_services(spark, example, as_of=as_of).collect()
    b = services.daily_services(spark, doubled, as_of=as_of).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    ra = regularity.route_regularity(spark, example).collect()
    rb = regularity.route_regularity(spark, doubled).collect()
    assert sorted(map(tuple, ra), key=str) == sorted(map(tuple, rb), key=str)
    va = {r.idrutaestacion: r.validaciones_20240624 for r in validations.validation_report(spark, example).collect()}
    vb = {r.idrutaestacion: r.validaciones_20240624 for r in validations.validation_report(spark, doubled).collect()}
    assert vb == {k: (v * 2 if v is not None else None) for k, v in va.items()}


def _state(spark, dates):
    rows = [(None, None, None, None, "r", p, "lun_vie", 1, 1, 1, d)
            for p, ds in zip(("anual", "mensual", "semanal"), dates) for d in ds]
    return spark.createDataFrame(rows, REGULARITY)


@pytest.mark.parametrize("dates,expected", [
    (([], [], []), {"anual", "mensual", "semanal"}),
    (([None], [None], [None]), {"anual", "mensual", "semanal"}),
    (([D(2024, 1, 1)], [D(2024, 7, 1)], [D(2024, 7, 1)]), set()),
    (([D(2024, 1, 2)], [D(2024, 7, 1)], [D(2024, 6, 30)]), {"semanal"}),
    (([D(2024, 1, 2), D(2023, 12, 31)], [D(2024, 7, 2), None], [D(2024, 7, 2), D(2024, 7, 2)]),
     {"anual"}),
])
def test_stale_periods(spark, dates, expected):
    rows = stale_periods(_state(spark, dates), D(2024, 7, 3)).collect()
    assert len(rows) == 3
    assert {r.periodo for r in rows if r.recalcular} == expected


def test_lowercase_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["EOT", "Ruta_Hex", "Línea"])
    assert lowercase_columns(df).columns == ["eot", "ruta_hex", "línea"]
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], ["EOT", "eot"]))


def test_event_key(spark):
    df = spark.createDataFrame([("1", 23, "x"), ("12", 3, "x"), ("1", None, "x")],
                               "a string, b bigint, c string")
    assert [r.k for r in df.select(event_key("a", "b", "c").alias("k")).collect()] == \
        ["123x", "123x", None]


def test_scrub_utf8(spark):
    # Bytes made up for the test: an encoded surrogate between valid characters.
    raw = bytes.fromhex("61EDA080C3B1")
    df = spark.createDataFrame([(bytearray(raw),), (bytearray("ok�".encode()),),
                                (bytearray(b"\xc3"),), (None,)], "b binary")
    out = [r.s for r in df.select(scrub_utf8(F.col("b").cast("string")).alias("s")).collect()]
    assert out == ["añ", "ok�", "", None]


def test_scrub_utf8_matches_python(spark):
    """Removing ill-formed bytes agrees with Python's decoder on random byte strings."""
    import random
    rng = random.Random(7)
    # Random bytes made up for the test, biased toward multi-byte lead and continuation bytes.
    alphabet = list(range(0x20, 0x7f)) + list(range(0x80, 0x100)) * 2
    samples = [bytes(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "b binary")
    out = [r.s for r in df.select(scrub_utf8(F.col("b").cast("string")).alias("s")).collect()]
    assert out == [s.decode("utf-8", errors="ignore") for s in samples]


def test_wide_view_of_the_example(spark, example):
    from farelens.operators.regularity_state import regularity_wide
    long = regularity.route_regularity(spark, example, as_of=D(2024, 7, 3))
    wide = {(r.ruta_hex, r.idrutaestacion): r for r in regularity_wide(long).collect()}
    aa = wide[("00aa", "00aa")]
    assert (aa.promedio_anual_lun_vie, aa.promedio_mensual_lun_vie, aa.promedio_semanal_lun_vie) \
        == (1, 0, 1)
    assert aa.promedio_anual_sab is None and aa.promedio_mensual_dom is None
    assert (aa.fecha_calculo_anual, aa.fecha_calculo_mensual, aa.fecha_calculo_semanal) \
        == (D(2024, 7, 3),) * 3
    bb = wide[(None, "00bb")]
    assert (bb.promedio_mensual_sab, bb.promedio_semanal_dom, bb.promedio_anual_lun_vie) \
        == (1, 1, None)
    assert bb.fecha_calculo_anual is None
    # The NULL route matches the catalogue row without a code (company Beta).
    assert wide[(None, None)].promedio_semanal_lun_vie == 0
