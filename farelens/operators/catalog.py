"""Catalogue checks: duplicates, orphans, case conflicts, revisions and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import upper_code
from ..schemas import CATALOGUE_COLUMNS
from .dimensions import bounded_broadcast, null_safe_key

# Reconciliation states.
MATCHED, IDLE, UNCATALOGUED = "ok", "sin_trafico", "no_catalogada"
# Reasons a catalogue row leaves the hierarchy.
NO_COMPANY, NO_ASSOCIATION = "sin_eot", "sin_gremio"
# Revision changes.
ADDED, REMOVED = "alta", "baja"


def duplicate_route_codes(catalogue: DataFrame) -> DataFrame:
    """Codes held by more than one catalogue row once case is ignored.

    Such codes multiply the rows of any report joined to the catalogue.
    Columns: clave (upper-case code, NULL group for NULL codes), filas,
    variantes (distinct stored spellings), empresas (distinct company codes).
    """
    return (catalogue.groupBy(upper_code("ruta_hex").alias("clave"))
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.count_distinct("ruta_hex").alias("variantes"),
                 F.count_distinct("id_eot_catalogo").alias("empresas"))
            .where(F.col("filas") > 1))


def orphan_routes(catalogue: DataFrame, companies: DataFrame, associations: DataFrame) -> DataFrame:
    """Catalogue rows the hierarchy drops, with the reason (``motivo``)."""
    e = bounded_broadcast(companies.select("cod_catalogo", "gre_id")).alias("e")
    g = bounded_broadcast(associations.select(F.col("gre_id").alias("g_id"))
                          .distinct()).alias("g")
    c = catalogue.alias("c")
    joined = (c.join(e, F.col("c.id_eot_catalogo") == F.col("e.cod_catalogo"), "left")
               .join(g, F.col("e.gre_id") == F.col("g.g_id"), "left"))
    motivo = (F.when(F.col("e.cod_catalogo").isNull(), F.lit(NO_COMPANY))
               .when(F.col("g.g_id").isNull(), F.lit(NO_ASSOCIATION)))
    return (joined.where(motivo.isNotNull())
            .select(*[F.col(f"c.{n}") for n in CATALOGUE_COLUMNS], motivo.alias("motivo")))


def route_traffic(taps: DataFrame) -> DataFrame:
    """Rows per route code over the whole feed (any event code; NULL is a code)."""
    return taps.groupBy("idrutaestacion").agg(F.count(F.lit(1)).alias("filas"))


def reconcile_catalogue(hierarchy: DataFrame, traffic: DataFrame) -> DataFrame:
    """Full outer match of hierarchy rows with codes seen in traffic.

    Codes match exactly, NULL matching NULL. ``estado`` is ``ok`` for a match,
    ``sin_trafico`` for an idle catalogued route and ``no_catalogada`` for
    traffic on a code the hierarchy lacks. Both inputs are route-sized.
    """
    h = hierarchy.select("gre_nombre", "eot", "ruta_hex", F.lit(True).alias("in_h")).alias("h")
    t = traffic.select("idrutaestacion", "filas", F.lit(True).alias("in_t")).alias("t")
    joined = h.join(t, null_safe_key(F.col("h.ruta_hex"), F.col("t.idrutaestacion")), "full")
    in_h = F.col("h.in_h").isNotNull()
    in_t = F.col("t.in_t").isNotNull()
    estado = (F.when(in_h & in_t, F.lit(MATCHED)).when(in_h, F.lit(IDLE))
               .otherwise(F.lit(UNCATALOGUED)))
    return joined.select(F.col("h.gre_nombre"), F.col("h.eot"), F.col("h.ruta_hex"),
                         F.col("t.idrutaestacion"), F.col("t.filas"), estado.alias("estado"))


def revision_diff(new_rows: DataFrame, old_rows: DataFrame) -> DataFrame:
    """Multiset difference between two catalogue versions.

    A row present k times in the new version and j times in the old gives
    ``k - j`` rows marked ``alta`` or ``j - k`` rows marked ``baja``. Values
    compare exactly and NULL equals NULL.
    """
    new = new_rows.select(*CATALOGUE_COLUMNS)
    old = old_rows.select(*CATALOGUE_COLUMNS)
    return (new.exceptAll(old).withColumn("cambio", F.lit(ADDED))
            .unionByName(old.exceptAll(new).withColumn("cambio", F.lit(REMOVED))))


def route_code_case_conflicts(taps: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Codes written in more than one letter case across traffic and catalogue.

    Columns: codigo (upper case), en_transacciones and en_catalogo (distinct
    spellings in each source), filas (transaction rows of any spelling).
    """
    traffic = (taps.where(F.col("idrutaestacion").isNotNull())
               .groupBy(F.col("idrutaestacion").alias("codigo_original"))
               .agg(F.count(F.lit(1)).alias("filas"))
               .withColumn("fuente", F.lit("t")))
    listed = (catalogue.where(F.col("ruta_hex").isNotNull())
              .select(F.col("ruta_hex").alias("codigo_original")).distinct()
              .withColumn("filas", F.lit(0).cast("long"))
              .withColumn("fuente", F.lit("c")))
    spellings = traffic.unionByName(listed)
    return (spellings.groupBy(upper_code("codigo_original").alias("codigo"))
            .agg(F.count_distinct("codigo_original").alias("spellings"),
                 F.count(F.when(F.col("fuente") == "t", 1)).alias("en_transacciones"),
                 F.count(F.when(F.col("fuente") == "c", 1)).alias("en_catalogo"),
                 F.sum("filas").cast("long").alias("filas"))
            .where(F.col("spellings") >= 2)
            .select("codigo", "en_transacciones", "en_catalogo", "filas"))
