"""Command line for the scheduled jobs.

    python -m farelens daily-services --tables /data/fares --target reports.servicios_diarios
    python -m farelens refresh-regularity --tables /data/fares --target reports.promedio_diario_operacion
    python -m farelens validation-report --tables /data/fares --day 2024-06-24 --day 2024-06-29 --out /reports/v
    python -m farelens import-catalog --tables /data/fares --target reports.catalogo_rutas
    python -m farelens import-catalog --workbook /data/catalogo.xlsx --target reports.catalogo_rutas
    python -m farelens backfill-services --tables /data/fares --since 2023-01-01 --out /data/servicios_historia
    python -m farelens update-series --tables /data/fares --since 2023-01-01 --out /data/serie_mensual

``--as-of`` defaults to today; every job resolves it once per run. The master
and cluster settings come from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from .plans import catalog, regularity, services, validations
from .plans.inputs import route_hierarchy
from .session import build_session
from .sources import tables


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farelens")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("daily-services", "refresh-regularity", "validation-report", "import-catalog",
                 "backfill-services", "update-series"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=name != "import-catalog", help="folder with one <table>.parquet per table")
        p.add_argument("--as-of", type=_date, default=dt.date.today())
        p.add_argument("--since", type=_date, help="first day of the history (backfill-services, update-series)")
        p.add_argument("--target", help="catalog table to publish")
        p.add_argument("--workbook", help="catalogue spreadsheet (import-catalog)")
        p.add_argument("--backup", help="backup table (refresh-regularity)")
        p.add_argument("--out", help="output folder")
        p.add_argument("--day", type=_date, action="append", help="report day (repeatable)")
        p.add_argument("--by-company", action="store_true")
        p.add_argument("--half-open", action="store_true",
                       help="whole-day windows instead of 00:00:00-23:59:59.000")
    args = parser.parse_args(argv)
    if args.job in ("backfill-services", "update-series") and args.since is None:
        parser.error(f"{args.job} needs --since")
    if args.job == "import-catalog" and (args.tables is None) == (args.workbook is None):
        parser.error("import-catalog needs either --tables or --workbook")
    spark = build_session(f"farelens-{args.job}")
    bounds = "half_open" if args.half_open else "closed"
    if args.job == "daily-services":
        services.publish_daily_services(spark, args.tables, args.target or tables.SERVICES_TABLE,
                                        args.as_of, bounds)
    elif args.job == "refresh-regularity":
        target = args.target or tables.REGULARITY_TABLE
        stale = regularity.refresh_regularity(
            spark, tables.read_transactions(spark, args.tables), route_hierarchy(spark, args.tables),
            target, args.backup or f"{target}_backup", args.as_of)
        print("recomputed:", ", ".join(stale) or "nothing")
    elif args.job == "validation-report":
        days = args.day or [args.as_of - dt.timedelta(days=1)]
        report = validations.validation_report(spark, args.tables, days, bounds)
        validations.export_report(report, args.out, by_company=args.by_company)
    elif args.job == "import-catalog":
        target = args.target or tables.CATALOGUE_TABLE
        if args.workbook:
            catalog.publish_catalogue_workbook(spark, args.workbook, target)
        else:
            sheet = tables.read_table(spark, args.tables, tables.CATALOGUE_SHEET_TABLE)
            catalog.publish_catalogue(spark, sheet, target)
    elif args.job == "backfill-services":
        services.backfill_daily_services(spark, args.tables, args.out, args.since + dt.timedelta(days=1),
                                         args.as_of)
    elif args.job == "update-series":
        regularity.update_monthly_series(spark, args.tables, args.out, args.since, args.as_of)
    spark.stop()


if __name__ == "__main__":
    main()
