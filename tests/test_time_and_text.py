"""Time bounds in any time zone, long ill-formed cells, weeks outside the month, emptied dates."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from farelens.functions.calendar import ts_literal
from farelens.functions.text import scrub_utf8
from farelens.operators.devices import inactive_devices
from farelens.operators.graph import connected_components


@pytest.fixture(params=["UTC", "America/Asuncion"])
def zone(request, spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_midnight_is_midnight_in_every_zone(spark, zone):
    row = spark.range(1).select(ts_literal(dt.date(2024, 7, 2)).cast("string").alias("d"),
                                ts_literal(dt.datetime(2024, 7, 2, 23, 59, 59)).cast("string").alias("t")).first()
    assert tuple(row) == ("2024-07-02 00:00:00", "2024-07-02 23:59:59")


def test_longest_cell_with_bad_bytes(spark):
    # Deliberately corrupted text: an encoded surrogate within a cell of full length.
    cell = "ñ".encode() * 8000 + b"\xed\xa0\x80" + b"x" * 16764
    row = spark.createDataFrame([(bytearray(cell),)], "b binary").select(scrub_utf8(F.col("b").cast("string")).alias("t")).first()
    assert row.t == "ñ" * 8000 + "x" * 16764


def test_device_seen_in_a_week_after_the_month_is_active(spark):
    rows = spark.createDataFrame(
        [("a", 8, "0001", "2024-06-10 08:00:00"), ("a", 8, "0001", "2024-07-03 08:00:00"), ("b", 4, "0002", "2024-06-11 09:00:00")],
        "idsam string, tipoevento int, idrutaestacion string, t string").withColumn("fechahoraevento", F.col("t").cast("timestamp_ntz"))
    found = inactive_devices(rows, dt.date(2024, 6, 1), dt.date(2024, 7, 1), dt.date(2024, 7, 1)).collect()
    assert [(r.idsam, r.ultima, r.rutas) for r in found] == [("b", dt.datetime(2024, 6, 11, 9), 1)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}
