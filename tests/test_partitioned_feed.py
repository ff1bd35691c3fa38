"""A feed stored partitioned by event date gives the same results and prunes folders."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from farelens.functions.calendar import previous_periods, restrict_to_periods
from farelens.plans import analytics, feed, regularity, services, validations
from farelens.sources import tables


@pytest.fixture(scope="module")
def partitioned(spark, sf_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("partitioned")
    tables.write_partitioned_transactions(tables.read_transactions(spark, sf_dir),
                                          str(folder / "c_transacciones.parquet"))
    for name in ("catalogo_rutas", "eots", "gremios", "promedio_diario_operacion"):
        source = tables.table_path(sf_dir, name)
        copy = shutil.copytree if os.path.isdir(source) else shutil.copy
        copy(source, tables.table_path(str(folder), name))
    return str(folder)


JOBS = {
    "daily_services": services.daily_services,
    "route_regularity": regularity.route_regularity,
    "regularity_monthly_series": regularity.regularity_monthly_series,
    "regularity_weekly_series": regularity.regularity_weekly_series,
    "mean_daily_devices": regularity.mean_daily_devices,
    "validation_report": validations.validation_report,
    "top_routes_by_validations": validations.top_routes_by_validations,
    "inactive_devices": feed.inactive_devices,
    "route_missing_days": feed.route_missing_days,
    "clock_skew_events": feed.clock_skew_events,
    "quarantine_transactions": feed.quarantine_transactions,
    "route_demand_forecast": analytics.route_demand_forecast,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows(spark, sf_dir, partitioned, name):
    a = JOBS[name](spark, sf_dir)
    b = JOBS[name](spark, partitioned)
    assert a.columns == b.columns
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_partition_filters_reach_the_scan(spark, partitioned):
    plan = services.daily_services(spark, partitioned)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dia_evento" in plan
    assert "dia_evento" in plan and "2024-07-02" in plan


def test_regularity_reads_only_the_folders_of_its_periods(spark, partitioned):
    """The last year, month and week before the report date, without the months between them."""
    taps = tables.read_transactions(spark, partitioned)
    periods = previous_periods(dt.date(2024, 7, 2))
    read = {r.dia_evento for r in restrict_to_periods(taps, periods).select("dia_evento").distinct().collect()}
    stored = {r.dia_evento for r in taps.select("dia_evento").distinct().collect()}
    assert read == {day for day in stored if day and (day.year == 2023 or dt.date(2024, 6, 1) <= day < dt.date(2024, 7, 1))}
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = regularity.route_regularity(spark, partitioned)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = [line.split("PartitionFilters: ")[1].split("PushedFilters")[0] for line in plan.splitlines() if "dia_evento" in line and "PartitionFilters" in line]
    assert filters and all("2024-01-01" in f and "2024-06-01" in f for f in filters)
