"""Readers: declared schemas, JDBC range slices and the workbook folder loader."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens import schemas
from farelens.plans import catalog
from farelens.sources import jdbc, tables, workbooks

from .xlsx_files import write_xlsx


def test_read_transactions_keeps_rows_and_extra_columns(spark, sf_dir):
    df = tables.read_transactions(spark, sf_dir)
    assert df.columns[-1] == "fechahoracarga"
    assert dict(df.dtypes)["fechahoraevento"] == "timestamp_ntz"
    assert df.count() == spark.read.parquet(tables.table_path(sf_dir, "c_transacciones")).count()


def test_conform_rejects_missing_and_incompatible_columns(spark):
    ok = spark.createDataFrame([("a", 1)], "idsam string, tipoevento int")
    narrow = T.StructType([T.StructField("idsam", T.StringType()),
                           T.StructField("tipoevento", T.LongType())])
    assert dict(schemas.conform(ok, narrow).dtypes)["tipoevento"] == "bigint"
    with pytest.raises(schemas.SchemaError, match="missing column"):
        schemas.conform(ok.drop("idsam"), narrow)
    with pytest.raises(schemas.SchemaError, match="tipoevento"):
        schemas.conform(spark.createDataFrame([("a", "x")], "idsam string, tipoevento string"),
                        narrow)


def test_conform_keeps_wall_clock_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 6, 24, 23, 59, 59),)],
                                   "fechahoraevento timestamp_ntz")
        out = schemas.conform(df, T.StructType([T.StructField("fechahoraevento",
                                                              T.TimestampNTZType())]))
        assert out.first()[0] == dt.datetime(2024, 6, 24, 23, 59, 59)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_jdbc_slices_cover_range_once():
    lo, hi = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    slices = jdbc.slice_bounds(lo, hi, 7)
    assert slices[0][0] == lo and slices[-1][1] == hi
    assert all(a < b for a, b in slices)
    assert all(prev[1] == nxt[0] for prev, nxt in zip(slices, slices[1:]))
    preds = jdbc.range_predicates("fechahoraevento", lo, hi, 3)
    assert preds[0] == ("fechahoraevento >= TIMESTAMP '2024-06-01 00:00:00' AND "
                        "fechahoraevento < TIMESTAMP '2024-06-11 00:00:00'")


def test_workbook_folder_round_trip(spark, sf_dir, tmp_path):
    sheet = catalog.import_catalog(spark, sf_dir)
    header = sheet.columns
    rows = [list(r) for r in sheet.collect()]
    rows = [r for r in rows if any(v is not None for v in r)]
    folder = tmp_path / "libros"
    os.makedirs(folder / "sub")
    thirds = [rows[0::3], rows[1::3], rows[2::3]]
    write_xlsx(str(folder / "a.xlsx"), header, thirds[0])
    write_xlsx(str(folder / "b.xlsx"), header, thirds[1], shared=True)
    write_xlsx(str(folder / "sub" / "c.xlsx"), header, thirds[2])
    schema = T.StructType([f for f in sheet.schema.fields])
    back = workbooks.read_workbooks(spark, str(folder), schema=schema)
    assert back.columns == ["archivo", "fila", *header]
    assert Counter(tuple(r)[2:] for r in back.collect()) == Counter(map(tuple, rows))
    per_file = {os.path.basename(r.archivo): r.n for r in
                back.groupBy("archivo").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_file == {"a.xlsx": len(thirds[0]), "b.xlsx": len(thirds[1]), "c.xlsx": len(thirds[2])}


def test_workbook_keeps_cells_under_odd_headers_and_blank_rows(spark, tmp_path):
    write_xlsx(str(tmp_path / "a.xlsx"), ["k", "k", None, "fila", " "],
               [["1", "2", "3", "4", "5", "6"], [None], ["01", None, None, None, None, None], [None]])
    table = workbooks.read_workbooks(spark, str(tmp_path / "a.xlsx")).orderBy("fila")
    assert table.columns == ["archivo", "fila", "k", "k_2", "columna_3", "fila_2", "columna_5", "columna_6"]
    assert [tuple(r)[1:] for r in table.collect()] == [
        (2, "1", "2", "3", "4", "5", "6"), (3, *[None] * 6), (4, "01", *[None] * 5)]


def test_cells_without_a_position_follow_the_one_before(tmp_path):
    path = tmp_path / "a.xlsx"
    write_xlsx(str(path), ["a", "b"], [["1", "2"]])
    bare = io.BytesIO()
    with zipfile.ZipFile(path) as source, zipfile.ZipFile(bare, "w") as target:
        for name in source.namelist():
            target.writestr(name, re.sub(rb' r="[A-Z]*\d+"', b"", source.read(name)))
    assert list(workbooks.sheet_rows(bare.getvalue())) == [(1, {1: "a", 2: "b"}), (2, {1: "1", 2: "2"})]
