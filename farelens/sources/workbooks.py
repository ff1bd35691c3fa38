"""Bulk loading a folder of spreadsheet workbooks (``.xlsx``) into one table.

Each file is read as bytes with the ``binaryFile`` source, and a ``mapInPandas``
step emits its first sheet row by row, as a map from column name to text. The
first row with a cell gives a sheet's column names. The parsed rows are staged
below the shared checkpoint folder, so that finding the columns and reading the
values parse each file once. A workbook is a zip archive that must be read
whole, so each file is handled by one task; a folder of many workbooks spreads
across the cluster.
"""

from __future__ import annotations

import io
import itertools
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

ROWS = T.StructType([
    T.StructField("archivo", T.StringType(), False),
    T.StructField("fila", T.IntegerType(), False),
    T.StructField("columnas", T.ArrayType(T.StringType(), False), False),
    T.StructField("valores", T.MapType(T.StringType(), T.StringType()), False),
])
ROWS_PER_BATCH = 5_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)\d+")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _cell_text(cell, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return _text(cell)
    value = cell.findtext(f"{_MAIN}v")
    return shared[int(value)] if cell.get("t") == "s" and value is not None else value


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column number: text}) of every row of the first sheet.

    Rows and cells without a position follow the one before them, as the file
    format has it. Cells without a value are left out.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml"))
                      .iter(f"{_MAIN}si")]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    number = 0
    for row in sheet.iter(f"{_MAIN}row"):
        number = int(row.get("r", number + 1))
        column, cells = 0, {}
        for cell in row.iter(f"{_MAIN}c"):
            match = _REF.fullmatch(cell.get("r", ""))
            column = _column_number(match.group(1)) if match else column + 1
            value = _cell_text(cell, shared)
            if value is not None:
                cells[column] = value
        yield number, cells


def column_names(header: dict[int, str], width: int) -> list[str]:
    """One name for each of ``width`` columns.

    A blank or missing header becomes ``columna_<number>``. A name already given
    to an earlier column, or to the file and row columns, gets a suffix ``_2``, ``_3``, ...
    """
    names = ["archivo", "fila"]
    for column in range(1, width + 1):
        own = header.get(column, "")
        base = own if own.strip() else f"columna_{column}"
        suffixed = (f"{base}_{n}" for n in itertools.count(2))
        names.append(next(name for name in itertools.chain([base], suffixed) if name not in names
                          and (name == own or name not in header.values())))
    return names[2:]


def table_rows(content: bytes) -> Iterator[tuple[int, list[str], dict[str, str]]]:
    """(row number, column names, values by column name) of each row below the header.

    Blank rows between filled ones are kept; those after the last filled row are not.
    """
    filled = [(number, cells) for number, cells in sheet_rows(content) if cells]
    if not filled:
        return
    names = column_names(filled[0][1], max(max(cells) for _, cells in filled))
    previous = filled[0][0]
    for number, cells in filled[1:]:
        for blank in range(previous + 1, number):
            yield blank, names, {}
        yield number, names, {names[column - 1]: value for column, value in cells.items()}
        previous = number


def _rows_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = ((path, *row) for row in table_rows(bytes(content)))
            while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
                yield pd.DataFrame(chunk, columns=ROWS.names)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """One table from the first sheet of every workbook under ``folder`` (or of one file).

    ``archivo`` is the source file of each row and ``fila`` its sheet row. The
    other columns are those of all sheets in sheet order, NULL where a file
    lacks one; see :func:`column_names` for blank and repeated headers. Values
    are text unless ``schema`` names the columns and their types, applied with
    ``try_cast`` so that a bad cell becomes NULL instead of failing the load.
    """
    staged = scratch_path(spark, "libros")
    (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
     .option("recursiveFileLookup", "true").load(folder).select("path", "content")
     .mapInPandas(_rows_of_files, ROWS).write.parquet(staged))
    rows = spark.read.schema(ROWS).parquet(staged)
    if schema is None:
        # One row per distinct column name: the sheets' widths bound it, not their rows.
        header = (rows.select(F.posexplode("columnas").alias("posicion", "nombre"))
                  .groupBy("nombre").agg(F.min("posicion").alias("posicion"))
                  .orderBy("posicion", "nombre").collect())
        schema = T.StructType([T.StructField(r.nombre, T.StringType()) for r in header])
    return rows.select("archivo", "fila", *[
        F.col("valores")[F.lit(f.name)].try_cast(f.dataType).alias(f.name) for f in schema.fields])
