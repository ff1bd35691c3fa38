"""The share of one task stays the same as the feed grows."""

from __future__ import annotations

import datetime as dt

import pytest

from farelens import schemas
from farelens.operators import anomalies, movement, network, quality, spread

from .builders import tap

T = dt.datetime


@pytest.fixture()
def feed(spark, monkeypatch):
    """300 rows of a made-up feed, to be dealt over 30 tasks."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    rows = [tap(f"D{i % 20}", T(2024, 1, 1) + dt.timedelta(hours=i), consecutivo=i) for i in range(300)]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS_WITH_UPLOAD)


def test_bus_runs_are_dealt_by_rows(feed):
    assert movement.bus_runs(feed).rdd.getNumPartitions() == 30


def test_alignments_are_dealt_by_rows(spark, feed):
    arrivals = feed.selectExpr("idsam", "fechahoraevento AS fechahora_llegada", "1L AS id_parada")
    stops = spark.createDataFrame([("00aa", 1, 1)], "ruta_hex string, orden int, id_parada long")
    assert network.align_runs(movement.bus_runs(feed), arrivals, stops).rdd.getNumPartitions() == 30


def test_device_days_are_dealt_by_rows(feed):
    assert anomalies.flag_device_days(feed).rdd.getNumPartitions() == 30


def test_distinct_events_are_dealt_by_rows(feed):
    assert quality.event_copies(feed).rdd.getNumPartitions() == 30


def test_rows_before_are_found_across_dates(spark):
    """The row before may lie several dates back; rows without a key have none and are left out."""
    rows = [("A", T(2024, 1, 1, 8), 1), ("A", T(2024, 1, 1, 9), 2), ("A", T(2024, 1, 5, 7), 3), ("B", T(2024, 1, 5, 6), 4), (None, T(2024, 1, 5), 5)]
    found = movement.with_previous(spark.createDataFrame(rows, "k string, fechahoraevento timestamp_ntz, v int"), "k", "v")
    assert {r.v: r.anterior and r.anterior.v for r in found.collect()} == {1: None, 2: 1, 3: 2, 4: None}
