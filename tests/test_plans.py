"""Physical plans: fact scans, pushed filters, pruned columns and broadcast joins.

Results do not show how a job runs, so these tests read the planned physical
plan: how often the fact table is scanned, what reaches the Parquet reader, and
that joins against the facts broadcast the dimension instead of shuffling the
facts.
"""

from __future__ import annotations

import re

from farelens.plans import regularity, services, validations

FACT = "c_transacciones.parquet"


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _fact_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and FACT in line]


def test_daily_services_plan(spark, sf_dir):
    plan = _plan(services.daily_services(spark, sf_dir))
    scans = _fact_scans(plan)
    assert len(scans) == 1
    assert "GreaterThanOrEqual(fechahoraevento,2024-07-02T00:00)" in scans[0]
    assert "In(tipoevento, [4,8])" in scans[0]
    assert "montoevento" not in scans[0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_regularity_reads_the_facts_twice(spark, sf_dir):
    plan = _plan(regularity.route_regularity(spark, sf_dir))
    scans = _fact_scans(plan)
    assert len(scans) == 2
    assert all("fechahoraevento,2023-01-01T00:00" in s for s in scans)
    # One scan reads only the event time (operating days).
    assert any(re.search(r"ReadSchema: struct<fechahoraevento:timestamp_ntz>", s) for s in scans)
    assert "SortMergeJoin" not in plan


def test_validation_report_is_one_scan_for_any_number_of_days(spark, sf_dir):
    for job in (validations.validation_report, validations.validation_report_month):
        scans = _fact_scans(_plan(job(spark, sf_dir)))
        assert len(scans) == 1
        assert "EqualTo(tipoevento,4)" in scans[0]


def test_company_attribution_broadcasts_the_hierarchy(spark, sf_dir):
    plan = _plan(regularity.regularity_by_company(spark, sf_dir))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 1


def _below_first_exchange(plan: str, needle: str) -> bool:
    """True when ``needle`` appears below (as a child of) the plan's first hash exchange.

    Plans print parents first, so a child sits on a later line than its parent.
    """
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    hits = [i for i, line in enumerate(lines) if needle in line]
    return bool(exchanges) and any(i > exchanges[0] for i in hits)


def test_hot_keys_are_combined_before_the_shuffle(spark, sf_dir):
    """Copies of one event, device or device-hour are merged map-side before shuffling."""
    from farelens.plans import feed
    assert _below_first_exchange(_plan(feed.dedup_transactions(spark, sf_dir)),
                                 "partial_min(fechahoracarga")
    assert _below_first_exchange(_plan(feed.device_lifecycle(spark, sf_dir)), "partial_count")
    services_plan = _plan(services.daily_services(spark, sf_dir))
    aggregates = [line for line in services_plan.splitlines() if "HashAggregate(keys=[" in line]
    assert len(aggregates) >= 2
    assert _below_first_exchange(services_plan, "HashAggregate(keys=[")
