"""Small hand-built tables for behaviour tests.

All rows are made up for the tests; device, card and route codes are
invented.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

from farelens import schemas

T = dt.datetime


def tap(idsam, ts, tipo=4, producto="4d4f", ruta="00aa", consecutivo=1, serial="1000",
        carga=None, monto="1.00"):
    carga = carga or ts + dt.timedelta(hours=1)
    return (idsam, consecutivo, serial, ts, producto, "0001", idsam,
            decimal.Decimal(monto) if monto is not None else None, tipo, ruta, carga)


def write_tables(spark, folder, taps, catalogue=None, companies=None, associations=None,
                 stored=None):
    """Write the given rows as a tables folder and return its path."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(taps, schemas.TRANSACTIONS_WITH_UPLOAD) \
        .write.mode("overwrite").parquet(f"{folder}/c_transacciones.parquet")
    if catalogue is not None:
        spark.createDataFrame(catalogue, schemas.CATALOGUE) \
            .write.mode("overwrite").parquet(f"{folder}/catalogo_rutas.parquet")
    if companies is not None:
        spark.createDataFrame(companies, schemas.COMPANIES) \
            .write.mode("overwrite").parquet(f"{folder}/eots.parquet")
    if associations is not None:
        spark.createDataFrame(associations, schemas.ASSOCIATIONS) \
            .write.mode("overwrite").parquet(f"{folder}/gremios.parquet")
    if stored is not None:
        spark.createDataFrame(stored, schemas.REGULARITY) \
            .write.mode("overwrite").parquet(f"{folder}/promedio_diario_operacion.parquet")
    return folder


def cat_row(ruta_hex, company, eot):
    return (eot, None, ruta_hex, "IDA", "1", "A", "x", "y", "ruta", None, company)


# The worked example: twelve taps covering the reports' edge cases.
EXAMPLE_TAPS = [
    tap("A", T(2024, 6, 24, 8, 10)),                                   # ordinary Monday validation
    tap("A", T(2024, 6, 24, 8, 10)),                                   # exact repeat
    tap("B", T(2024, 6, 24, 8, 20), tipo=8, producto="4553"),          # operating, not a validation
    tap("C", T(2024, 6, 24, 23, 59, 59, 500000)),                      # last second of the day
    tap("A", T(2024, 6, 25, 0, 0)),                                    # exactly midnight
    tap("D", T(2024, 6, 24, 9, 0), producto="4553", ruta=None),        # NULL route
    tap("E", T(2024, 6, 26, 10, 0), tipo=1, ruta="00bb"),              # counts only in day counts
    tap("B", T(2024, 6, 29, 11, 0), producto="4553", ruta="00bb"),     # Saturday
    tap("B", T(2024, 6, 30, 12, 0), producto="0000", ruta="00bb"),     # Sunday, other product
    tap("C", T(2024, 6, 30, 13, 0), ruta="00ff"),                      # uncatalogued route
    tap("A", T(2023, 3, 6, 7, 0)),                                     # previous year
    tap("F", T(2024, 6, 10, 7, 0), ruta="00bb"),                       # previous month only
]
EXAMPLE_CATALOGUE = [cat_row("00aa", 1, "Alfa"), cat_row("00BB", 2, "Beta"),
                     cat_row("00cc", 1, "Alfa"), cat_row(None, 2, "Beta"),
                     cat_row("00dd", 9, "Gamma")]
EXAMPLE_COMPANIES = [(1, "Alfa", 10), (2, "Beta", 10)]
EXAMPLE_ASSOCIATIONS = [(10, "Norte")]


def example_tables(spark, folder, stored=None):
    return write_tables(spark, folder, EXAMPLE_TAPS, EXAMPLE_CATALOGUE, EXAMPLE_COMPANIES,
                        EXAMPLE_ASSOCIATIONS, stored)
