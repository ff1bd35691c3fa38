"""Every job with a SQL statement gives the statement's rows on the shared tables.

Runs on ``$TEST_DATA_DIR/sf0.01`` (or ``$TEST_SF``) and on the ``odd`` tables,
which add NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from farelens.plans import analytics, catalog, feed, movement, network, regularity, services, validations

from .oracle import assert_same_rows, duck

CASES = {
    "daily_services": (services.daily_services, services.DAILY_SERVICES_SQL),
    "daily_services_half_open": (services.daily_services_half_open,
                                 services.DAILY_SERVICES_HALF_OPEN_SQL),
    "daily_services_late_rows": (services.late_service_rows, services.DAILY_SERVICES_LATE_ROWS_SQL),
    "hourly_presence_history": (services.hourly_presence_history,
                                services.HOURLY_PRESENCE_HISTORY_SQL),
    "daily_presence_history": (services.daily_presence_history, services.DAILY_PRESENCE_HISTORY_SQL),
    "route_daily_devices": (services.route_daily_devices, services.ROUTE_DAILY_DEVICES_SQL),
    "route_hourly_devices": (services.route_hourly_devices, services.ROUTE_HOURLY_DEVICES_SQL),
    "route_service_span": (services.route_service_span, services.ROUTE_SERVICE_SPAN_SQL),
    "multi_route_devices": (services.multi_route_devices, services.MULTI_ROUTE_DEVICES_SQL),
    "company_service_hours": (services.company_service_hours, services.COMPANY_SERVICE_HOURS_SQL),
    "device_route_assignment": (services.device_route_assignment,
                                services.DEVICE_ROUTE_ASSIGNMENT_SQL),
    "weekly_validation_trend": (validations.weekly_validation_trend,
                                validations.WEEKLY_VALIDATION_TREND_SQL),
    "route_regularity": (regularity.route_regularity, regularity.ROUTE_REGULARITY_SQL),
    "mean_daily_devices": (regularity.mean_daily_devices, regularity.MEAN_DAILY_DEVICES_SQL),
    "route_service_variability": (regularity.route_service_variability,
                                  regularity.ROUTE_SERVICE_VARIABILITY_SQL),
    "regularity_by_company": (regularity.regularity_by_company, regularity.REGULARITY_BY_COMPANY_SQL),
    "regularity_by_trunk": (regularity.regularity_by_trunk, regularity.REGULARITY_BY_TRUNK_SQL),
    "regularity_by_association": (regularity.regularity_by_association,
                                  regularity.REGULARITY_BY_ASSOCIATION_SQL),
    "regularity_monthly_series": (regularity.regularity_monthly_series,
                                  regularity.REGULARITY_MONTHLY_SERIES_SQL),
    "regularity_weekly_series": (regularity.regularity_weekly_series,
                                 regularity.REGULARITY_WEEKLY_SERIES_SQL),
    "stale_periods": (regularity.stale_periods, regularity.STALE_PERIODS_SQL),
    "regularity_wide": (regularity.regularity_wide, regularity.REGULARITY_WIDE_SQL),
    "validation_report": (validations.validation_report, validations.VALIDATION_REPORT_SQL),
    "validation_report_half_open": (validations.validation_report_half_open,
                                    validations.VALIDATION_REPORT_HALF_OPEN_SQL),
    "validation_report_month": (validations.validation_report_month,
                                validations.VALIDATION_REPORT_MONTH_SQL),
    "daily_validations_by_route": (validations.daily_validations_by_route,
                                   validations.DAILY_VALIDATIONS_BY_ROUTE_SQL),
    "hourly_validations_by_route": (validations.hourly_validations_by_route,
                                    validations.HOURLY_VALIDATIONS_BY_ROUTE_SQL),
    "peak_hour_by_route": (validations.peak_hour_by_route, validations.PEAK_HOUR_BY_ROUTE_SQL),
    "route_occupancy_profile": (validations.route_occupancy_profile,
                                validations.ROUTE_OCCUPANCY_PROFILE_SQL),
    "top_routes_by_validations": (validations.top_routes_by_validations,
                                  validations.TOP_ROUTES_BY_VALIDATIONS_SQL),
    "company_daily_validations": (validations.company_daily_validations,
                                  validations.COMPANY_DAILY_VALIDATIONS_SQL),
    "product_validation_mix": (validations.product_validation_mix,
                               validations.PRODUCT_VALIDATION_MIX_SQL),
    "riders_by_route_day": (validations.riders_by_route_day, validations.RIDERS_BY_ROUTE_DAY_SQL),
    "catalog_duplicate_keys": (catalog.catalog_duplicate_keys, catalog.CATALOG_DUPLICATE_KEYS_SQL),
    "catalog_orphan_routes": (catalog.catalog_orphan_routes, catalog.CATALOG_ORPHAN_ROUTES_SQL),
    "route_code_case_conflicts": (catalog.route_code_case_conflicts,
                                  catalog.ROUTE_CODE_CASE_CONFLICTS_SQL),
    "catalog_reconciliation": (catalog.catalog_reconciliation, catalog.CATALOG_RECONCILIATION_SQL),
    "read_transactions": (feed.read_transactions, feed.READ_TRANSACTIONS_SQL),
    "dedup_transactions": (feed.dedup_transactions, feed.DEDUP_TRANSACTIONS_SQL),
    "repeated_event_keys": (feed.repeated_event_keys, feed.REPEATED_EVENT_KEYS_SQL),
    "event_route_conflicts": (feed.event_route_conflicts, feed.EVENT_ROUTE_CONFLICTS_SQL),
    "clock_skew_events": (feed.clock_skew_events, feed.CLOCK_SKEW_EVENTS_SQL),
    "transaction_quality_report": (feed.transaction_quality_report,
                                   feed.TRANSACTION_QUALITY_REPORT_SQL),
    "quarantine_transactions": (feed.quarantine_transactions, feed.QUARANTINE_TRANSACTIONS_SQL),
    "event_type_profile": (feed.event_type_profile, feed.EVENT_TYPE_PROFILE_SQL),
    "operating_calendar": (feed.operating_calendar, feed.OPERATING_CALENDAR_SQL),
    "device_daily_summary": (feed.device_daily_summary, feed.DEVICE_DAILY_SUMMARY_SQL),
    "device_lifecycle": (feed.device_lifecycle, feed.DEVICE_LIFECYCLE_SQL),
    "inactive_devices": (feed.inactive_devices, feed.INACTIVE_DEVICES_SQL),
    "device_sequence_gaps": (feed.device_sequence_gaps, feed.DEVICE_SEQUENCE_GAPS_SQL),
    "upload_latency_by_device": (feed.upload_latency_by_device, feed.UPLOAD_LATENCY_BY_DEVICE_SQL),
    "route_missing_days": (feed.route_missing_days, feed.ROUTE_MISSING_DAYS_SQL),
    "route_fleet_components": (analytics.route_fleet_components,
                               analytics.ROUTE_FLEET_COMPONENTS_SQL),
    "route_demand_forecast": (analytics.route_demand_forecast, analytics.ROUTE_DEMAND_FORECAST_SQL),
    "bus_runs": (movement.bus_runs, movement.BUS_RUNS_SQL),
    "route_headways": (movement.route_headways, movement.ROUTE_HEADWAYS_SQL),
    "card_transfers": (movement.card_transfers, movement.CARD_TRANSFERS_SQL),
    "stop_boardings": (movement.stop_boardings, movement.STOP_BOARDINGS_SQL),
    "stop_od_matrix": (movement.stop_od_matrix, movement.STOP_OD_MATRIX_SQL),
    "route_load_profile": (movement.route_load_profile, movement.ROUTE_LOAD_PROFILE_SQL),
    "holiday_service_levels": (movement.holiday_service_levels, movement.HOLIDAY_SERVICE_LEVELS_SQL),
    "company_fare_settlement": (movement.company_fare_settlement, movement.COMPANY_FARE_SETTLEMENT_SQL),
    "settlement_adjustments": (movement.settlement_adjustments, movement.SETTLEMENT_ADJUSTMENTS_SQL),
    "impossible_card_travel": (network.impossible_card_travel, network.IMPOSSIBLE_CARD_TRAVEL_SQL),
    "device_clock_correction": (feed.device_clock_correction, feed.DEVICE_CLOCK_CORRECTION_SQL),
    "recover_event_routes": (feed.recover_event_routes, feed.RECOVER_EVENT_ROUTES_SQL),
}

ORDERED = {"daily_services", "daily_services_half_open"}


@pytest.fixture(scope="module")
def shared_con(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, shared_con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), shared_con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_con, sql)


def test_daily_services_order(spark, sf_dir):
    """Rows come ordered by company ascending by code point, NULLs last."""
    eots = [r.eot for r in services.daily_services(spark, sf_dir).select("eot").collect()]
    named = [e for e in eots if e is not None]
    assert named == sorted(named)
    assert all(e is None for e in eots[len(named):])


def test_validation_report_order(spark, sf_dir):
    rows = validations.validation_report(spark, sf_dir).collect()
    keys = [r.ruta_hex if r.ruta_hex is not None else r.idrutaestacion for r in rows]
    present = [k for k in keys if k is not None]
    assert present == sorted(present)
    assert all(k is None for k in keys[len(present):])


def test_route_hierarchy_matches_lookups(spark, odd_dir, odd_con):
    assert_same_rows(catalog.route_hierarchy(spark, odd_dir), odd_con, "SELECT * FROM jerarquia_rutas")
