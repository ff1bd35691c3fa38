"""Streaming jobs: after reading the whole feed, even across a restart, they equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelens.operators import spread
from farelens.plans import feed, services, validations
from farelens.schemas import EVENT_COLUMNS, UPLOAD_TIME
from farelens.sources import tables
from farelens.streaming import jobs

from .oracle import assert_same_rows, duck


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def feed_parts(spark, sf_dir, tmp_path_factory):
    """The feed split by upload month into files written in upload order."""
    root = str(tmp_path_factory.mktemp("feed_parts"))
    taps = tables.read_transactions(spark, sf_dir).select(*EVENT_COLUMNS, UPLOAD_TIME)
    months = sorted(r.m for r in taps.select(F.trunc(UPLOAD_TIME, "month").alias("m"))
                    .distinct().collect())
    parts = []
    for m in months:
        path = f"{root}/{m:%Y-%m}"
        taps.where(F.trunc(UPLOAD_TIME, "month") == F.lit(m)).coalesce(1) \
            .write.parquet(path)
        parts.append(path)
    return parts


def _fill(source, parts):
    """Move the given month folders' files into the stream source folder, in order."""
    os.makedirs(source, exist_ok=True)
    for part in parts:
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name),
                        os.path.join(source, f"{os.path.basename(part)}-{name}"))


def _run_in_two_stops(spark, feed_parts, tmp_path, start):
    """Run a query over the first half of the feed, stop it, add the rest and restart it."""
    source = str(tmp_path / "source")
    half = len(feed_parts) // 2
    _fill(source, feed_parts[:half])
    start(jobs.transaction_stream(spark, source, max_files_per_trigger=1)).awaitTermination()
    _fill(source, feed_parts[half:])
    start(jobs.transaction_stream(spark, source, max_files_per_trigger=2)).awaitTermination()


def test_dedup_stream(spark, sf_dir, feed_parts, tmp_path):
    sink, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    _run_in_two_stops(spark, feed_parts, tmp_path, lambda s: jobs.dedup_to(s, sink, ckpt))
    assert _multiset(jobs.read_clean(spark, sink)) == _multiset(feed.dedup_transactions(spark, sf_dir))


def test_dedup_tasks_grow_with_the_rows_compared(spark, feed_parts, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    tasks, write, setting = [], jobs.write_batch, "spark.sql.shuffle.partitions"
    monkeypatch.setattr(jobs, "write_batch", lambda df, *args: tasks.append(int(df.sparkSession.conf.get(setting))) or write(df, *args))
    source, before = str(tmp_path / "source"), spark.conf.get(setting)
    _fill(source, feed_parts[:2])
    rows = spark.read.parquet(source).count()
    jobs.dedup_to(jobs.transaction_stream(spark, source), str(tmp_path / "clean"), str(tmp_path / "ckpt")).awaitTermination()
    assert tasks == [max(int(before), -(-rows // 20))] and tasks[0] > int(before) == int(spark.conf.get(setting))


def test_replayed_dedup_batch_writes_the_same_rows(spark, sf_dir, feed_parts, tmp_path):
    """A batch that was written but not yet committed runs again after a stop."""
    sink, ckpt = str(tmp_path / "clean"), tmp_path / "ckpt"
    _run_in_two_stops(spark, feed_parts, tmp_path, lambda s: jobs.dedup_to(s, sink, str(ckpt)))
    before = _multiset(jobs.read_clean(spark, sink))
    last = max((f for f in (ckpt / "commits").iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()
    (ckpt / "commits" / f".{last.name}.crc").unlink(missing_ok=True)
    jobs.dedup_to(jobs.transaction_stream(spark, str(tmp_path / "source")), sink, str(ckpt)).awaitTermination()
    assert _multiset(jobs.read_clean(spark, sink)) == before


def test_hourly_presence_stream(spark, sf_dir, feed_parts, tmp_path):
    sink, ckpt = str(tmp_path / "presence"), str(tmp_path / "ckpt")
    _run_in_two_stops(spark, feed_parts, tmp_path,
                      lambda s: jobs.hourly_presence_to(s, sink, ckpt))
    got = jobs.read_appended(spark, sink, jobs.PRESENCE_KEYS)
    assert _multiset(got) == _multiset(services.hourly_presence_history(spark, sf_dir))


def _state_files(checkpoint):
    """Kinds of the state's files: ``zip`` from a store on disk, ``delta`` from one on the heap."""
    return {f.suffix.lstrip(".") for f in (checkpoint / "state").rglob("[0-9]*.*")} & {"zip", "delta"}


def test_presence_keeps_its_state_off_the_heap(spark, feed_parts, tmp_path):
    before = spark.conf.get(jobs.STATE_STORE)
    _fill(str(tmp_path / "source"), feed_parts[:1])
    stream = jobs.transaction_stream(spark, str(tmp_path / "source"))
    jobs.hourly_presence_to(stream, str(tmp_path / "presence"), str(tmp_path / "ckpt")).awaitTermination()
    assert _state_files(tmp_path / "ckpt") == {"zip"} and spark.conf.get(jobs.STATE_STORE) == before


def test_daily_services_stream(spark, sf_dir, feed_parts, tmp_path):
    sink, ckpt = str(tmp_path / "services"), str(tmp_path / "ckpt")
    catalogue = tables.read_catalogue(spark, sf_dir)
    _run_in_two_stops(spark, feed_parts, tmp_path,
                      lambda s: jobs.daily_services_to(s, catalogue, sink, ckpt))
    columns = ["idsam", "idrutaestacion", "fecha", "hora", "eot", "ruta_dec", "ruta_hex", "sentido",
               "linea", "ramal", "origen", "destino", "identificacion", "identificador_troncal"]
    got = jobs.read_appended(spark, sink, columns)
    assert_same_rows(got, duck(sf_dir), services.DAILY_SERVICES_HISTORY_SQL)


def test_validation_counts_stream(spark, sf_dir, feed_parts, tmp_path):
    sink, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    _run_in_two_stops(spark, feed_parts, tmp_path,
                      lambda s: jobs.validation_counts_to(s, sink, ckpt))
    got = jobs.current_counts(spark, sink, ["idrutaestacion", "fecha"], "validaciones")
    assert _multiset(got) == _multiset(validations.daily_validations_by_route(spark, sf_dir))


def test_counts_keep_their_state_off_the_heap(spark, feed_parts, tmp_path):
    _fill(str(tmp_path / "source"), feed_parts[:1])
    stream = jobs.transaction_stream(spark, str(tmp_path / "source"))
    jobs.validation_counts_to(stream, str(tmp_path / "counts"), str(tmp_path / "ckpt")).awaitTermination()
    assert _state_files(tmp_path / "ckpt") == {"zip"}


def test_counts_go_on_from_a_checkpoint_with_state_on_the_heap(spark, sf_dir, feed_parts, tmp_path, monkeypatch):
    sink, ckpt, stores = str(tmp_path / "counts"), tmp_path / "ckpt", [spark.conf.get(jobs.STATE_STORE), jobs.RECOMMENDED_CONF[jobs.STATE_STORE]]

    def start(stream):
        monkeypatch.setitem(jobs.RECOMMENDED_CONF, jobs.STATE_STORE, stores.pop(0))
        return jobs.validation_counts_to(stream, sink, str(ckpt))

    _run_in_two_stops(spark, feed_parts, tmp_path, start)
    assert _state_files(ckpt) == {"delta"}
    got = jobs.current_counts(spark, sink, ["idrutaestacion", "fecha"], "validaciones")
    assert _multiset(got) == _multiset(validations.daily_validations_by_route(spark, sf_dir))


def test_route_daily_devices_stream(spark, sf_dir, feed_parts, tmp_path):
    sink, ckpt = str(tmp_path / "devices"), str(tmp_path / "ckpt")
    _run_in_two_stops(spark, feed_parts, tmp_path,
                      lambda s: jobs.route_daily_devices_to(s, sink, ckpt))
    got = jobs.current_totals(spark, sink, ["idrutaestacion", "fecha"], "dispositivos")
    assert _multiset(got) == _multiset(services.route_daily_devices(spark, sf_dir))
