"""Publishing, snapshots, restores and refreshes of catalog tables, and resumable writers."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from farelens.operators.dimensions import route_hierarchy
from farelens.plans import regularity, services
from farelens.schemas import REGULARITY_COLUMNS
from farelens.sources import catalog_tables, tables

from .oracle import assert_same_rows, duck
from .xlsx_files import write_xlsx


@pytest.fixture()
def db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    return name


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def _stored(spark, sf_dir, db):
    table, backup = f"{db}.promedio_diario_operacion", f"{db}.promedio_diario_operacion_backup"
    tables.read_stored_regularity(spark, sf_dir).write.saveAsTable(table)
    return table, backup


def _hierarchy(spark, sf_dir):
    return route_hierarchy(tables.read_catalogue(spark, sf_dir), tables.read_companies(spark, sf_dir),
                           tables.read_associations(spark, sf_dir))


def test_snapshot_does_not_overwrite(spark, sf_dir, db):
    table, backup = _stored(spark, sf_dir, db)
    original = _multiset(spark.table(table))
    assert _multiset(regularity.snapshot_regularity(spark, table, backup)) == original
    spark.table(table).where("periodo = 'anual'").write.saveAsTable(f"{db}.solo_anual")
    assert not catalog_tables.snapshot_table(spark, f"{db}.solo_anual", backup)
    assert _multiset(spark.table(backup)) == original
    assert catalog_tables.snapshot_table(spark, f"{db}.solo_anual", backup, refresh=True)
    assert {r.periodo for r in spark.table(backup).collect()} == {"anual"}


def test_restore_requires_backup(spark, sf_dir, db):
    table, backup = _stored(spark, sf_dir, db)
    before = _multiset(spark.table(table))
    with pytest.raises(FileNotFoundError):
        regularity.restore_regularity_backup(spark, table, backup)
    assert _multiset(spark.table(table)) == before


def test_restore_puts_backup_back(spark, sf_dir, db):
    table, backup = _stored(spark, sf_dir, db)
    before = _multiset(spark.table(table))
    regularity.snapshot_regularity(spark, table, backup)
    catalog_tables.replace_table(spark.range(3).toDF("x"), table)
    assert _multiset(regularity.restore_regularity_backup(spark, table, backup)) == before
    assert not catalog_tables.table_exists(spark, backup)


def test_failed_publish_keeps_old_rows(spark, sf_dir, db):
    table, backup = _stored(spark, sf_dir, db)
    before = _multiset(spark.table(table))
    failing = spark.table(table).withColumn(
        "dias", F.expr("CASE WHEN dias >= 0 THEN dias ELSE 1 END")
        .cast("long")).withColumn("boom", F.expr("assert_true(false, 'write failed')"))
    with pytest.raises(Exception):
        catalog_tables.publish_with_backup(spark, failing, table, backup)
    assert _multiset(spark.table(table)) == before


def test_refresh_matches_sql_and_is_idempotent(spark, sf_dir, db):
    table, backup = _stored(spark, sf_dir, db)
    before = _multiset(spark.table(table))
    taps, hier = tables.read_transactions(spark, sf_dir), _hierarchy(spark, sf_dir)
    stale = regularity.refresh_regularity(spark, taps, hier, table, backup, regularity.REPORT_DATE)
    # The stored annual rows date from 2024-01-02, inside the current year.
    assert set(stale) == {"mensual", "semanal"}
    assert_same_rows(spark.table(table).select(*REGULARITY_COLUMNS), duck(sf_dir),
                     regularity.REFRESH_REGULARITY_SQL)
    assert _multiset(spark.table(backup)) == before
    after = _multiset(spark.table(table))
    assert regularity.refresh_regularity(spark, taps, hier, table, backup,
                                         regularity.REPORT_DATE) == []
    assert _multiset(spark.table(table)) == after


def test_refresh_of_one_stale_period_keeps_the_others(spark, sf_dir, db):
    table, backup = _stored(spark, sf_dir, db)
    taps, hier = tables.read_transactions(spark, sf_dir), _hierarchy(spark, sf_dir)
    regularity.refresh_regularity(spark, taps, hier, table, backup, regularity.REPORT_DATE)
    first = spark.table(table)
    fresh_before = _multiset(first.where("periodo <> 'semanal'"))
    # A week later only the weekly period is stale.
    later = regularity.REPORT_DATE + dt.timedelta(days=7)
    assert regularity.refresh_regularity(spark, taps, hier, table, backup, later) == ["semanal"]
    assert _multiset(spark.table(table).where("periodo <> 'semanal'")) == fresh_before
    assert {r.fecha_calculo for r in spark.table(table).where("periodo = 'semanal'").collect()} \
        == {later}


def test_refresh_of_missing_table(spark, sf_dir, db):
    table, backup = f"{db}.nueva", f"{db}.nueva_backup"
    taps, hier = tables.read_transactions(spark, sf_dir), _hierarchy(spark, sf_dir)
    regularity.refresh_regularity(spark, taps, hier, table, backup, regularity.REPORT_DATE)
    expected = _multiset(regularity.route_regularity(spark, sf_dir))
    assert _multiset(spark.table(table)) == expected
    assert not catalog_tables.table_exists(spark, backup)


def test_publish_daily_services(spark, sf_dir, db):
    out = services.publish_daily_services(spark, sf_dir, f"{db}.servicios_diarios")
    assert _multiset(out) == _multiset(services.daily_services(spark, sf_dir))


def test_backfill_resumes_and_redoes_one_date(spark, sf_dir, tmp_path):
    target = str(tmp_path / "historia")
    first, last = dt.date(2024, 5, 20), dt.date(2024, 6, 20)
    done = services.backfill_daily_services(spark, sf_dir, target, first=first,
                                            last=dt.date(2024, 6, 2), days_per_job=5)
    assert done[0] == first
    # A rerun over the full range computes only the dates not yet written.
    rest = services.backfill_daily_services(spark, sf_dir, target, first=first, last=last,
                                            days_per_job=5)
    assert rest == [dt.date(2024, 6, 3) + dt.timedelta(days=i) for i in range(18)]
    assert services.backfill_daily_services(spark, sf_dir, target, first=first, last=last) == []
    stored = services.read_backfill(spark, target)
    for d in (first, dt.date(2024, 6, 11), last):
        one = services.daily_services(spark, sf_dir, as_of=d)
        assert _multiset(stored.where(F.col("as_of") == d).drop("as_of")) == _multiset(one)
    before = _multiset(stored)
    services.backfill_daily_services(spark, sf_dir, target, redo=[dt.date(2024, 6, 11)])
    assert _multiset(services.read_backfill(spark, target)) == before


def test_incremental_series_resumes(spark, sf_dir, tmp_path):
    target = str(tmp_path / "serie")
    first = regularity.update_monthly_series(spark, sf_dir, target, as_of=dt.date(2023, 9, 15))
    assert first[-1] == dt.date(2023, 8, 1)
    rest = regularity.update_monthly_series(spark, sf_dir, target, months_per_job=4)
    assert rest[0] == dt.date(2023, 9, 1) and rest[-1] == dt.date(2024, 6, 1)
    assert regularity.update_monthly_series(spark, sf_dir, target) == []
    assert_same_rows(regularity.read_monthly_series(spark, target), duck(sf_dir),
                     regularity.REGULARITY_MONTHLY_SERIES_SQL)


def test_publish_catalogue(spark, sf_dir, db):
    from farelens.plans import catalog
    sheet = tables.read_table(spark, sf_dir, tables.CATALOGUE_SHEET_TABLE)
    out = catalog.publish_catalogue(spark, sheet, f"{db}.catalogo_rutas")
    assert _multiset(out) == _multiset(catalog.import_catalog(spark, sf_dir))
    assert out.columns[:3] == ["eot", "ruta_dec", "ruta_hex"]


def test_publish_catalogue_rejects_colliding_headers_and_raises_write_errors(spark, db):
    from farelens.plans import catalog
    colliding = spark.createDataFrame([("a", "b")], ["Ruta_Hex", "RUTA_HEX"])
    with pytest.raises(ValueError):
        catalog.publish_catalogue(spark, colliding, f"{db}.catalogo_rutas")
    assert not catalog_tables.table_exists(spark, f"{db}.catalogo_rutas")
    sheet = spark.createDataFrame([("a",)], ["EOT"])
    with pytest.raises(Exception):
        catalog.publish_catalogue(spark, sheet, "no_such_database.catalogo_rutas")


def test_write_dedup_transactions_is_idempotent(spark, sf_dir, tmp_path):
    from farelens.operators.events import dedup_events
    from farelens.plans import feed
    out = feed.write_dedup_transactions(spark, sf_dir, str(tmp_path / "limpia"))
    assert _multiset(out) == _multiset(feed.dedup_transactions(spark, sf_dir))
    assert _multiset(dedup_events(out)) == _multiset(out)
    assert out.count() <= tables.read_transactions(spark, sf_dir).count()


def test_quarantine_split_accounts_for_every_row(spark, odd_dir, tmp_path):
    from farelens.plans import feed
    good, bad = feed.write_quarantine(spark, odd_dir, str(tmp_path / "buenas"),
                                      str(tmp_path / "cuarentena"))
    everything = tables.read_transactions(spark, odd_dir)
    assert _multiset(good.unionByName(bad.drop("motivo"))) == _multiset(everything)
    assert {r.motivo for r in bad.select("motivo").distinct().collect()} <= {"campo_nulo", "reloj"}
    assert bad.where("motivo = 'reloj'").where("fechahoraevento <= fechahoracarga").count() == 0


def test_partition_values_of_missing_or_empty_dataset(spark, tmp_path):
    assert tables.distinct_partition_values(spark, str(tmp_path / "none"), "mes") == set()
    (tmp_path / "empty").mkdir()
    assert tables.distinct_partition_values(spark, str(tmp_path / "empty"), "mes") == set()


def test_failed_replace_keeps_old_rows(spark, sf_dir, db):
    target = f"{db}.servicios_diarios"
    first = services.publish_daily_services(spark, sf_dir, target)
    before = _multiset(first)
    failing = services.daily_services(spark, sf_dir).withColumn(
        "boom", F.expr("assert_true(false, 'write failed')"))
    with pytest.raises(Exception):
        catalog_tables.replace_table(failing, target)
    assert _multiset(spark.table(target)) == before
    # A replacement may read the table it replaces.
    catalog_tables.replace_table(spark.table(target).where("hora < 12"), target)
    assert spark.table(target).where("hora >= 12").count() == 0


@pytest.mark.parametrize("failing", [1, 2, 3])
@pytest.mark.parametrize("job", ["replace", "publish", "refresh", "restore"])
def test_a_failed_rename_leaves_every_table_as_it_was(spark, db, monkeypatch, job, failing):
    name, backup = f"{db}.actual", f"{db}.respaldo"
    spark.range(1).write.saveAsTable(name)
    spark.range(2).write.saveAsTable(backup)
    jobs = {
        "replace": (2, lambda: catalog_tables.replace_table(spark.range(3), name)),
        "publish": (3, lambda: catalog_tables.publish_with_backup(spark, spark.range(3), name, backup)),
        "refresh": (2, lambda: catalog_tables.snapshot_table(spark, name, backup, refresh=True)),
        "restore": (2, lambda: catalog_tables.restore_from_backup(spark, name, backup)),
    }
    renames, run = jobs[job]
    if failing > renames:
        pytest.skip("the job has fewer renames")
    rename, calls = catalog_tables._rename, []

    def fail_once(session, old, new):
        calls.append(new)
        if len(calls) == failing:
            raise OSError("rename failed")
        rename(session, old, new)

    monkeypatch.setattr(catalog_tables, "_rename", fail_once)
    with pytest.raises(OSError, match="rename failed"):
        run()
    assert {t.name for t in spark.catalog.listTables(db)} == {"actual", "respaldo"}
    assert (spark.table(name).count(), spark.table(backup).count()) == (1, 2)


def test_publish_catalogue_workbook(spark, sf_dir, db, tmp_path):
    from farelens.plans import catalog
    sheet = catalog.import_catalog(spark, sf_dir)
    write_xlsx(str(tmp_path / "catalogo.xlsx"), sheet.columns, [list(r) for r in sheet.collect()])
    out = catalog.publish_catalogue_workbook(spark, str(tmp_path / "catalogo.xlsx"), f"{db}.catalogo_rutas")
    assert out.dtypes == sheet.dtypes
    assert _multiset(out) == _multiset(sheet)
    write_xlsx(str(tmp_path / "choque.xlsx"), ["EOT", "eot"], [["a", "b"]])
    with pytest.raises(ValueError):
        catalog.publish_catalogue_workbook(spark, str(tmp_path / "choque.xlsx"), f"{db}.catalogo_rutas")
    assert _multiset(spark.table(f"{db}.catalogo_rutas")) == _multiset(sheet)
