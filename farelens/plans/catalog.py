"""Route catalogue jobs: import from the exported sheet, hierarchy and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import lowercase_columns, map_string_columns, scrub_utf8
from ..operators import catalog as cat
from ..schemas import CATALOGUE_COLUMNS
from ..sources import tables, workbooks
from ..sources.catalog_tables import replace_table
from . import inputs


# Columns of the catalogue sheet whose cells hold numbers.
SHEET_NUMBERS = ("ruta_dec", "id_eot_catalogo")


def clean_catalogue_sheet(sheet: DataFrame) -> DataFrame:
    """Lower-case the headers and remove ill-formed UTF-8 bytes from every text cell.

    Names keep accents and blanks; colliding names are rejected. Valid text,
    blanks, tabs, letter case and combining marks are unchanged, and non-text
    cells and column types stay as they are. Blank and repeated rows are kept.
    """
    return map_string_columns(lowercase_columns(sheet), scrub_utf8)


def import_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported catalogue sheet (``hoja_catalogo``), cleaned for publication."""
    return clean_catalogue_sheet(tables.read_table(spark, tables_dir, tables.CATALOGUE_SHEET_TABLE))


def publish_catalogue(spark: SparkSession, sheet: DataFrame, target: str) -> DataFrame:
    """Clean ``sheet`` and replace catalog table ``target`` with it; write errors propagate."""
    replace_table(clean_catalogue_sheet(sheet), target)
    return spark.table(target)


def publish_catalogue_workbook(spark: SparkSession, workbook: str, target: str) -> DataFrame:
    """Replace catalog table ``target`` with the first sheet of the ``workbook`` file, cleaned.

    Columns keep the sheet's order. Route and company numbers are read as
    numbers; every other column stays text, digits and outer blanks included.
    """
    rows = workbooks.read_workbooks(spark, workbook).drop("archivo", "fila")
    return publish_catalogue(spark, lowercase_columns(rows).withColumns(
        {name: F.col(name).try_cast("double") for name in SHEET_NUMBERS
         if name in map(str.lower, rows.columns)}), target)


def route_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route -> company -> association hierarchy with the trunk corridor."""
    return inputs.route_hierarchy(spark, tables_dir)


def catalog_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_route_codes(tables.read_catalogue(spark, tables_dir))


def catalog_orphan_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.orphan_routes(tables.read_catalogue(spark, tables_dir),
                             tables.read_companies(spark, tables_dir),
                             tables.read_associations(spark, tables_dir))


def catalogue_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next catalogue revision from the exported sheet, typed like the catalogue."""
    sheet = import_catalog(spark, tables_dir)
    return sheet.select(*[F.col(c).cast("int").alias(c) if c in ("ruta_dec", "id_eot_catalogo")
                          else F.col(c) for c in CATALOGUE_COLUMNS])


def catalog_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.revision_diff(catalogue_revision(spark, tables_dir),
                             tables.read_catalogue(spark, tables_dir))


def route_code_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.route_code_case_conflicts(tables.read_transactions(spark, tables_dir),
                                         tables.read_catalogue(spark, tables_dir))


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    taps = tables.read_transactions(spark, tables_dir)
    return cat.reconcile_catalogue(route_hierarchy(spark, tables_dir).drop("troncal"),
                                   cat.route_traffic(taps))


# --------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the tables.
# --------------------------------------------------------------------------


CATALOG_DUPLICATE_KEYS_SQL = """
SELECT upper(ruta_hex) AS clave, count(*) AS filas, COUNT(DISTINCT ruta_hex) AS variantes,
       COUNT(DISTINCT id_eot_catalogo) AS empresas
FROM catalogo_rutas GROUP BY 1 HAVING count(*) > 1
"""

CATALOG_ORPHAN_ROUTES_SQL = """
SELECT c.*, CASE WHEN e.cod_catalogo IS NULL THEN 'sin_eot' ELSE 'sin_gremio' END AS motivo
FROM catalogo_rutas c
LEFT JOIN eots e ON c.id_eot_catalogo = e.cod_catalogo
LEFT JOIN gremios g ON e.gre_id = g.gre_id
WHERE e.cod_catalogo IS NULL OR g.gre_id IS NULL
"""

ROUTE_CODE_CASE_CONFLICTS_SQL = """
WITH t AS (SELECT idrutaestacion AS codigo_original, count(*) AS filas, 't' AS fuente
           FROM c_transacciones WHERE idrutaestacion IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT ruta_hex AS codigo_original, 0 AS filas, 'c' AS fuente
      FROM catalogo_rutas WHERE ruta_hex IS NOT NULL),
u AS (SELECT * FROM t UNION ALL SELECT * FROM c)
SELECT upper(codigo_original) AS codigo, count(*) FILTER (WHERE fuente = 't') AS en_transacciones,
       count(*) FILTER (WHERE fuente = 'c') AS en_catalogo, CAST(sum(filas) AS BIGINT) AS filas
FROM u GROUP BY 1 HAVING COUNT(DISTINCT codigo_original) >= 2
"""

CATALOG_RECONCILIATION_SQL = f"""
WITH h AS (SELECT * FROM jerarquia_rutas),
t AS (SELECT idrutaestacion, count(*) AS filas FROM c_transacciones GROUP BY 1)
SELECT h.gre_nombre, h.eot, h.ruta_hex, t.idrutaestacion, t.filas,
       CASE WHEN h.eot IS NOT NULL AND t.filas IS NOT NULL THEN 'ok'
            WHEN h.eot IS NOT NULL THEN 'sin_trafico' ELSE 'no_catalogada' END AS estado
FROM h FULL OUTER JOIN t ON h.ruta_hex IS NOT DISTINCT FROM t.idrutaestacion
"""
