"""Jobs on the movement of buses and riders, and on the money they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import movement
from ..sources import tables


def bus_runs(spark: SparkSession, tables_dir: str, pause_minutes: int = 60) -> DataFrame:
    """The service each bus delivered, run by run, for regularity control."""
    return movement.bus_runs(tables.read_transactions(spark, tables_dir), pause_minutes)


def route_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between buses per route, date and hour, for monitoring service levels and bunching."""
    return movement.route_headways(tables.read_transactions(spark, tables_dir))


def card_transfers(spark: SparkSession, tables_dir: str, limit_minutes: int = 60) -> DataFrame:
    """Transfers between routes per date, for transfer demand."""
    return movement.card_transfers(tables.read_transactions(spark, tables_dir), limit_minutes)


def stop_boardings(spark: SparkSession, tables_dir: str, limit_minutes: int = 10) -> DataFrame:
    """Boardings per stop, direction and date, placed by the buses' logged arrivals."""
    return movement.stop_boardings(tables.read_transactions(spark, tables_dir),
                                   tables.read_table(spark, tables_dir, tables.ARRIVALS_TABLE),
                                   tables.read_table(spark, tables_dir, tables.STOPS_TABLE), limit_minutes)


def stop_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated trips between stops per day type, from each card's chain of boardings."""
    return movement.stop_trips(tables.read_transactions(spark, tables_dir),
                               tables.read_table(spark, tables_dir, tables.ARRIVALS_TABLE),
                               tables.read_table(spark, tables_dir, tables.STOPS_TABLE),
                               tables.read_table(spark, tables_dir, tables.ROUTE_STOPS_TABLE))


def route_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders aboard after every stop of a route, per day type and hour, to match frequencies and bus sizes to demand."""
    return movement.route_loads(tables.read_transactions(spark, tables_dir),
                                tables.read_table(spark, tables_dir, tables.ARRIVALS_TABLE),
                                tables.read_table(spark, tables_dir, tables.STOPS_TABLE),
                                tables.read_table(spark, tables_dir, tables.ROUTE_STOPS_TABLE))


def holiday_service_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buses on public holidays beside the usual Sunday and weekday service, for holiday timetables."""
    return movement.holiday_levels(tables.read_transactions(spark, tables_dir),
                                   tables.read_table(spark, tables_dir, tables.HOLIDAYS_TABLE))


def company_fare_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money due to each operating company per date, with what cannot be attributed shown apart."""
    return movement.fare_settlement(tables.read_transactions(spark, tables_dir),
                                    tables.read_catalogue(spark, tables_dir),
                                    tables.read_companies(spark, tables_dir))


def settlement_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late uploads and late route corrections add to or take from months already settled."""
    return movement.settlement_changes(tables.read_transactions(spark, tables_dir),
                                       tables.read_catalogue(spark, tables_dir),
                                       tables.read_companies(spark, tables_dir))


BUS_RUNS_SQL = """
WITH marks AS (SELECT DISTINCT idsam, fechahoraevento AS t, upper(idrutaestacion) AS r FROM c_transacciones
               WHERE tipoevento IN (4, 8) AND idrutaestacion IS NOT NULL),
steps AS (SELECT *, coalesce(lag(r) OVER w = r AND t - lag(t) OVER w <= INTERVAL 60 MINUTE, false) AS goes_on
          FROM marks WINDOW w AS (PARTITION BY idsam ORDER BY t, r)),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY idsam ORDER BY t, r) AS run FROM steps)
SELECT idsam, r AS idrutaestacion, min(t) AS inicio, max(t) AS fin, count(*) AS marcas
FROM numbered GROUP BY idsam, run, r
"""

ROUTE_HEADWAYS_SQL = """
WITH firsts AS (
  SELECT upper(idrutaestacion) AS r, date_trunc('hour', fechahoraevento) AS h, min(fechahoraevento) AS t
  FROM c_transacciones
  WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553') AND idrutaestacion IS NOT NULL GROUP BY r, h, idsam),
gaps AS (SELECT r, h, date_diff('microsecond', lag(t) OVER (PARTITION BY r, h ORDER BY t), t) / 1e6 AS gap FROM firsts)
SELECT r AS idrutaestacion, h::DATE AS fecha, hour(h)::INT AS hora, count(*) AS buses, avg(gap) AS intervalo_medio_seg,
       min(gap) AS intervalo_min_seg, max(gap) AS intervalo_max_seg
FROM gaps GROUP BY r, h
"""

CARD_TRANSFERS_SQL = """
WITH taps AS (
  SELECT serialmediopago AS card, fechahoraevento AS t, upper(idrutaestacion) AS r FROM c_transacciones
  WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553') AND serialmediopago IS NOT NULL AND idrutaestacion IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card, t ORDER BY fechahoracarga DESC, r) = 1),
steps AS (SELECT *, lag(r) OVER w AS r0, lag(t) OVER w AS t0 FROM taps WINDOW w AS (PARTITION BY card ORDER BY t))
SELECT t::DATE AS fecha, r0 AS ruta_origen, r AS ruta_destino, count(*) AS transbordos, count(DISTINCT card) AS tarjetas
FROM steps WHERE r0 <> r AND t - t0 <= INTERVAL 60 MINUTE GROUP BY 1, 2, 3
"""

_ARRIVALS = """
visits AS (SELECT idsam, fechahora_llegada AS a, id_parada, sentido FROM llegadas_paradas
  QUALIFY row_number() OVER (PARTITION BY idsam, a ORDER BY id_parada, sentido NULLS LAST) = 1)"""

STOP_BOARDINGS_SQL = f"""
WITH {_ARRIVALS},
taps AS (SELECT DISTINCT idsam, fechahoraevento AS t, serialmediopago FROM c_transacciones
         WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553')),
placed AS (SELECT t, CASE WHEN t - a <= INTERVAL 10 MINUTE THEN id_parada END AS id_parada,
                  CASE WHEN t - a <= INTERVAL 10 MINUTE THEN sentido END AS sentido
           FROM taps ASOF LEFT JOIN visits ON taps.idsam = visits.idsam AND taps.t >= visits.a)
SELECT t::DATE AS fecha, id_parada, sentido,
       (SELECT min(nombre) FROM paradas WHERE paradas.id_parada = placed.id_parada) AS nombre, count(*) AS subidas
FROM placed GROUP BY ALL
"""

_RIDES = f"""{_ARRIVALS},
taps AS (SELECT idsam, fechahoraevento AS t, serialmediopago AS card, upper(idrutaestacion) AS r, fechahoracarga AS up
         FROM c_transacciones WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553')
           AND serialmediopago IS NOT NULL AND idrutaestacion IS NOT NULL),
placed AS (SELECT card, t, r, id_parada AS o FROM taps ASOF JOIN visits ON taps.idsam = visits.idsam AND taps.t >= visits.a
           WHERE t - a <= INTERVAL 10 MINUTE
           QUALIFY row_number() OVER (PARTITION BY card, t ORDER BY up DESC, r, taps.idsam) = 1),
legs AS (SELECT row_number() OVER () AS leg, t, r, o, CASE WHEN count(*) OVER (PARTITION BY card, t::DATE) > 1 THEN
           coalesce(lead(o) OVER w, first_value(o) OVER w) END AS n,
           CASE dayofweek(t) WHEN 0 THEN 'dom' WHEN 6 THEN 'sab' ELSE 'lun_vie' END AS tipo_dia,
           (SELECT min(orden) FROM paradas_ruta AS p WHERE upper(p.ruta_hex) = r AND p.id_parada = o) AS first_orden
         FROM placed WINDOW w AS (PARTITION BY card, t::DATE ORDER BY t)),
line AS (SELECT DISTINCT upper(ruta_hex) AS r, orden, id_parada, x_m, y_m FROM paradas_ruta JOIN paradas USING (id_parada)),
ends AS (SELECT leg, line.id_parada AS d, orden AS last_orden FROM legs JOIN line USING (r)
         JOIN (SELECT DISTINCT id_parada AS n, x_m AS x, y_m AS y FROM paradas) AS aim USING (n)
         WHERE orden > first_orden AND (x_m - x) ** 2 + (y_m - y) ** 2 <= 4000000
         QUALIFY row_number() OVER (PARTITION BY leg ORDER BY (x_m - x) ** 2 + (y_m - y) ** 2, orden, line.id_parada) = 1)"""

STOP_OD_MATRIX_SQL = f"""
WITH {_RIDES}
SELECT tipo_dia, o AS origen, d AS destino, count(*) AS viajes FROM legs LEFT JOIN ends USING (leg) GROUP BY ALL
"""

ROUTE_LOAD_PROFILE_SQL = f"""
WITH {_RIDES},
rides AS (SELECT r, tipo_dia, hour(t)::INT AS hora, first_orden, last_orden FROM legs JOIN ends USING (leg)),
dates AS (SELECT CASE dayofweek(t) WHEN 0 THEN 'dom' WHEN 6 THEN 'sab' ELSE 'lun_vie' END AS tipo_dia, count(DISTINCT t::DATE) AS n
          FROM (SELECT idsam, fechahoraevento AS t FROM c_transacciones WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553')) AS b
          ASOF JOIN visits ON b.idsam = visits.idsam AND b.t >= visits.a WHERE t - a <= INTERVAL 10 MINUTE GROUP BY 1),
places AS (SELECT upper(ruta_hex) AS r, orden, min(id_parada) AS id_parada FROM paradas_ruta GROUP BY 1, 2)
SELECT r AS idrutaestacion, tipo_dia, hora, orden, id_parada, count(*) FILTER (first_orden = orden) AS subidas,
       count(*) FILTER (last_orden = orden) AS bajadas, count(*) FILTER (first_orden <= orden AND last_orden > orden) AS a_bordo,
       count(*) FILTER (first_orden <= orden AND last_orden > orden) / any_value(n) AS carga_media
FROM rides JOIN places USING (r) JOIN dates USING (tipo_dia) GROUP BY r, tipo_dia, hora, orden, id_parada
"""

HOLIDAY_SERVICE_LEVELS_SQL = """
WITH days AS (SELECT DISTINCT fechahoraevento::DATE AS d, d IN (SELECT fecha FROM feriados WHERE fecha IS NOT NULL) AS free FROM c_transacciones),
buses AS (SELECT fechahoraevento::DATE AS d, upper(idrutaestacion) AS r, count(DISTINCT idsam) AS n FROM c_transacciones
          WHERE tipoevento IN (4, 8) AND idrutaestacion IS NOT NULL GROUP BY 1, 2),
routes AS (SELECT DISTINCT date_trunc('month', d) AS m, r FROM buses),
grid AS (SELECT m, r, d, free, coalesce(n, 0) AS n
         FROM routes JOIN days ON date_trunc('month', d) = m LEFT JOIN buses USING (d, r)),
usual AS (SELECT m, r, avg(n) FILTER (NOT free AND dayofweek(d) = 0) AS s,
                 avg(n) FILTER (NOT free AND dayofweek(d) BETWEEN 1 AND 5) AS w FROM grid GROUP BY m, r)
SELECT d AS fecha, r AS idrutaestacion, n AS buses_feriado, s AS buses_domingo, w AS buses_laborable
FROM grid JOIN usual USING (m, r) WHERE free
"""

COMPANY_FARE_SETTLEMENT_SQL = """
WITH money AS (
  SELECT fechahoraevento::DATE AS fecha, upper(idrutaestacion) AS r, montoevento AS a FROM c_transacciones
  WHERE a < 0 OR tipoevento = 4 AND a IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY idsam, consecutivoevento
    ORDER BY fechahoracarga DESC, a DESC, idrutaestacion NULLS LAST, fechahoraevento) = 1),
owners AS (SELECT upper(ruta_hex) AS r, min(cod_catalogo) AS cod_catalogo, min(eot_nombre) AS eot_nombre
           FROM catalogo_rutas JOIN eots ON id_eot_catalogo = cod_catalogo
           GROUP BY 1 HAVING count(DISTINCT cod_catalogo) = 1)
SELECT fecha, cod_catalogo, eot_nombre, sum(greatest(a, 0))::DECIMAL(28, 2) AS cobros,
       sum(least(a, 0))::DECIMAL(28, 2) AS reversos, sum(a)::DECIMAL(28, 2) AS neto
FROM money LEFT JOIN owners USING (r) GROUP BY ALL
"""

SETTLEMENT_ADJUSTMENTS_SQL = """
WITH money AS (
  SELECT idsam, consecutivoevento AS c, fechahoracarga AS up, fechahoraevento AS t, idrutaestacion AS r, montoevento AS a,
         date_trunc('month', fechahoraevento)::DATE AS mes
  FROM c_transacciones WHERE a < 0 OR tipoevento = 4 AND a IS NOT NULL),
months AS (SELECT DISTINCT mes AS m FROM money),
closed AS (SELECT m, mes, r, a FROM months JOIN money ON up < m + INTERVAL 1 MONTH + INTERVAL 5 DAY
           QUALIFY row_number() OVER (PARTITION BY m, idsam, c ORDER BY up DESC, a DESC, r NULLS LAST, t) = 1),
latest AS (SELECT mes, r, a FROM money QUALIFY row_number() OVER (PARTITION BY idsam, c ORDER BY up DESC, a DESC, r NULLS LAST, t) = 1),
parts AS (SELECT mes, upper(r) AS r, a AS then_, 0 AS now_ FROM closed WHERE m = mes UNION ALL SELECT mes, upper(r), 0, a FROM latest),
owners AS (SELECT upper(ruta_hex) AS r, min(cod_catalogo) AS cod_catalogo, min(eot_nombre) AS eot_nombre
           FROM catalogo_rutas JOIN eots ON id_eot_catalogo = cod_catalogo
           GROUP BY 1 HAVING count(DISTINCT cod_catalogo) = 1)
SELECT mes, cod_catalogo, eot_nombre, sum(then_)::DECIMAL(28, 2) AS neto_cierre, sum(now_)::DECIMAL(28, 2) AS neto_actual,
       (sum(now_) - sum(then_))::DECIMAL(28, 2) AS ajuste
FROM parts LEFT JOIN owners USING (r) GROUP BY ALL
"""
