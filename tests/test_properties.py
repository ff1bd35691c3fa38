"""Results do not depend on row order or file layout, and stay right under heavy skew."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from farelens.plans import feed, regularity, services, validations
from farelens.sources import tables

from .oracle import assert_same_rows, duck

DIMENSIONS = ("catalogo_rutas", "eots", "gremios", "promedio_diario_operacion")


def _copy_dimensions(sf_dir, folder):
    for name in DIMENSIONS:
        source = tables.table_path(sf_dir, name)
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(
            source, tables.table_path(folder, name))


@pytest.fixture(scope="module")
def shuffled(spark, sf_dir, tmp_path_factory):
    """The feed in random row order, spread over 13 files."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    (tables.read_transactions(spark, sf_dir).orderBy(F.rand(11)).repartition(13)
     .write.parquet(tables.table_path(folder, "c_transacciones")))
    _copy_dimensions(sf_dir, folder)
    return folder


@pytest.fixture(scope="module")
def skewed(spark, sf_dir, tmp_path_factory):
    """A third of the rows moved to one device on one route (made-up device code)."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    taps = tables.read_transactions(spark, sf_dir)
    hot = F.abs(F.hash("idsam", "consecutivoevento", "fechahoraevento")) % 3 == 0
    (taps.withColumn("idsam", F.when(hot, F.lit("FFFF000000000000")).otherwise(F.col("idsam")))
     .withColumn("idrutaestacion", F.when(hot, F.lit("04e5")).otherwise(F.col("idrutaestacion")))
     .write.parquet(tables.table_path(folder, "c_transacciones")))
    _copy_dimensions(sf_dir, folder)
    return folder


JOBS = {
    "daily_services": (services.daily_services, services.DAILY_SERVICES_SQL),
    "route_regularity": (regularity.route_regularity, regularity.ROUTE_REGULARITY_SQL),
    "validation_report": (validations.validation_report, validations.VALIDATION_REPORT_SQL),
    "company_service_hours": (services.company_service_hours, services.COMPANY_SERVICE_HOURS_SQL),
    "device_lifecycle": (feed.device_lifecycle, feed.DEVICE_LIFECYCLE_SQL),
    "device_sequence_gaps": (feed.device_sequence_gaps, feed.DEVICE_SEQUENCE_GAPS_SQL),
    "dedup_transactions": (feed.dedup_transactions, feed.DEDUP_TRANSACTIONS_SQL),
    "multi_route_devices": (services.multi_route_devices, services.MULTI_ROUTE_DEVICES_SQL),
    "route_missing_days": (feed.route_missing_days, feed.ROUTE_MISSING_DAYS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_row_order_and_files_change_nothing(spark, sf_dir, shuffled, name):
    job, _ = JOBS[name]
    a = sorted(map(tuple, job(spark, sf_dir).collect()), key=str)
    b = sorted(map(tuple, job(spark, shuffled).collect()), key=str)
    assert a == b


@pytest.mark.parametrize("name", sorted(JOBS))
def test_one_hot_device_and_route(spark, skewed, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, skewed), duck(skewed), sql)
