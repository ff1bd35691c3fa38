"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pyarrow as pa

TABLES = ["c_transacciones", "catalogo_rutas", "eots", "gremios", "hoja_catalogo",
          "promedio_diario_operacion", "paradas", "paradas_ruta", "llegadas_paradas", "feriados"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "**", "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.register("jerarquia_rutas", hierarchy_by_lookup(con))
    return con


def hierarchy_by_lookup(con) -> pa.Table:
    """The route hierarchy worked out row by row, for statements that build on it."""
    companies, associations = {}, {}
    for code, name, association in con.execute("SELECT cod_catalogo, eot_nombre, gre_id FROM eots").fetchall():
        companies.setdefault(code, []).append((name, association))
    for code, name in con.execute("SELECT gre_id, gre_nombre FROM gremios").fetchall():
        associations.setdefault(code, []).append(name)
    routes = con.execute("SELECT id_eot_catalogo, identificador_troncal, ruta_hex FROM catalogo_rutas").fetchall()
    rows = [(group, company, trunk, code) for owner, trunk, code in routes if owner is not None
            for company, association in companies.get(owner, []) if association is not None
            for group in associations.get(association, [])]
    return pa.table({name: pa.array([row[i] for row in rows], pa.string())
                     for i, name in enumerate(("gre_nombre", "eot", "troncal", "ruta_hex"))})


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    names, expected = sql_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}, "
            f"extra {list(extra.items())[:5]}")
