"""Jobs on the stop network: runs against their stop order, and how fast riders get anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph, movement, network
from ..sources import tables


def route_stop_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that missed stops, served them out of order or left their route, for service control."""
    return network.align_runs(movement.bus_runs(tables.read_transactions(spark, tables_dir)),
                              tables.read_table(spark, tables_dir, tables.ARRIVALS_TABLE),
                              tables.read_table(spark, tables_dir, tables.ROUTE_STOPS_TABLE))


def stop_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest trip from every stop to every other, to find badly connected places."""
    return network.travel_times(*(tables.read_table(spark, tables_dir, name)
                                  for name in (tables.ARRIVALS_TABLE, tables.STOPS_TABLE, tables.ROUTE_STOPS_TABLE)))


def stop_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops that observed travel leads to, directly and through other busy stops, to choose places for interchanges."""
    trips = movement.stop_trips(tables.read_transactions(spark, tables_dir),
                                *(tables.read_table(spark, tables_dir, name)
                                  for name in (tables.ARRIVALS_TABLE, tables.STOPS_TABLE, tables.ROUTE_STOPS_TABLE)))
    return graph.importance(trips, "origen", "destino", "viajes").withColumnRenamed("node", "id_parada")


def impossible_card_travel(spark: SparkSession, tables_dir: str, metres_per_second: float = 25.0) -> DataFrame:
    """Cards used at two places too far apart for the time between, a sign of copied cards."""
    return network.impossible_travel(tables.read_transactions(spark, tables_dir), tables.read_table(spark, tables_dir, tables.ARRIVALS_TABLE),
                                     tables.read_table(spark, tables_dir, tables.STOPS_TABLE), metres_per_second)


IMPOSSIBLE_CARD_TRAVEL_SQL = """
WITH visits AS (SELECT idsam, fechahora_llegada AS a, min(id_parada) AS id_parada FROM llegadas_paradas GROUP BY 1, 2),
taps AS (SELECT DISTINCT idsam, fechahoraevento AS t, serialmediopago AS card FROM c_transacciones
         WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553') AND serialmediopago IS NOT NULL),
placed AS (SELECT card, t, taps.idsam AS bus, id_parada AS p, x_m, y_m
           FROM taps ASOF JOIN visits ON taps.idsam = visits.idsam AND taps.t >= visits.a JOIN paradas USING (id_parada)
           WHERE t - a <= INTERVAL 10 MINUTE),
steps AS (SELECT card, lag(t) OVER w AS t1, lag(bus) OVER w AS b1, lag(p) OVER w AS p1, t AS t2, bus AS b2, p AS p2,
                 sqrt(((x_m - lag(x_m) OVER w) ** 2 + (y_m - lag(y_m) OVER w) ** 2)::DOUBLE) AS metros
          FROM placed WINDOW w AS (PARTITION BY card ORDER BY t, bus))
SELECT card AS serialmediopago, t1 AS hora_1, b1 AS idsam_1, p1 AS parada_1, t2 AS hora_2, b2 AS idsam_2, p2 AS parada_2, metros
FROM steps WHERE b1 <> b2 AND metros > 25 * date_diff('microsecond', t1, t2) / 1e6
"""
