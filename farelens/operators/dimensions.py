"""Dimension joins: the route hierarchy and size-checked broadcasts.

Dimensions (routes, companies, associations) are small and fixed while the
transaction feed grows, so joins broadcast the dimension. A broadcast is only
requested after the dimension's row count is checked against a limit; above it
the join is left to the planner (sort-merge or shuffled hash join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast on request; a catalogue has a few hundred rows.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows of the dimension.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def route_hierarchy(catalogue: DataFrame, companies: DataFrame, associations: DataFrame,
                    with_trunk: bool = True) -> DataFrame:
    """Route -> company -> association.

    Inner joins on ``id_eot_catalogo = cod_catalogo`` and ``gre_id``: rows whose
    company or association is missing or NULL drop out, and each surviving
    catalogue row gives one row (repeats stay). Codes keep their stored case.
    """
    c = catalogue.alias("c")
    e = companies.alias("e")
    g = associations.alias("g")
    cols = [F.col("g.gre_nombre").alias("gre_nombre"), F.col("e.eot_nombre").alias("eot")]
    if with_trunk:
        cols.append(F.col("c.identificador_troncal").alias("troncal"))
    cols.append(F.col("c.ruta_hex").alias("ruta_hex"))
    return (c.join(bounded_broadcast(e), F.col("c.id_eot_catalogo") == F.col("e.cod_catalogo"))
             .join(bounded_broadcast(g), F.col("e.gre_id") == F.col("g.gre_id"))
             .select(*cols))


def null_safe_key(left: Column, right: Column) -> Column:
    """Join condition on route codes where NULL matches NULL."""
    return left.eqNullSafe(right)


def attach_hierarchy(metrics: DataFrame, hierarchy: DataFrame,
                     route_col: str = "idrutaestacion") -> DataFrame:
    """Every metric row with its hierarchy columns (NULL when the code is not catalogued).

    Codes match exactly, NULL matching NULL; a code with several hierarchy rows
    repeats the metric row.
    """
    h = bounded_broadcast(hierarchy).alias("h")
    m = metrics.alias("m")
    hier_cols = [F.col(f"h.{c}") for c in hierarchy.columns]
    return (m.join(h, null_safe_key(F.col(f"m.{route_col}"), F.col("h.ruta_hex")), "left")
             .select(*hier_cols, *[F.col(f"m.{c}") for c in metrics.columns]))


def attribute_routes(rows: DataFrame, hierarchy: DataFrame, group_col: str,
                     route_col: str = "idrutaestacion") -> DataFrame:
    """Add ``group_col`` (eot, troncal or gre_nombre) to each row through its route.

    A row goes to every distinct group value listed for its code (NULL matching
    NULL); a row whose code is not in the hierarchy gets NULL.
    """
    groups = bounded_broadcast(hierarchy.select("ruta_hex", group_col).distinct()).alias("h")
    r = rows.alias("r")
    return (r.join(groups, null_safe_key(F.col(f"r.{route_col}"), F.col("h.ruta_hex")), "left")
             .select(*[F.col(f"r.{c}") for c in rows.columns], F.col(f"h.{group_col}")))
