"""Where buses and riders go: runs, headways, transfers, stops and trips.

A busy device or card may hold much of the feed, so no window spans a whole key:
rows are ordered within a key and date (or a shorter slot), and each date gets the
last row of the date before as one row more. Dates are dealt over as many tasks as
the feed needs, so that a task's share does not grow with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_type, event_date, event_hour, ts_literal
from ..functions.predicates import fare_validation, operating_event
from ..functions.text import upper_code
from .dimensions import bounded_broadcast
from .spread import tasks_for

TS, ROUTE, CARD = "fechahoraevento", "idrutaestacion", "serialmediopago"


def minutes(count: int) -> Column:
    return F.make_dt_interval(mins=F.lit(count))


def latest_first(ts: str) -> Column:
    """A value that is smallest for the latest time, for use in ``min`` over structs."""
    return ts_literal(dt.date(2000, 1, 1)) - F.col(ts)


def with_previous(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``fecha`` and ``anterior``: time and ``value`` of the row before, for the same key."""
    mark = F.struct(TS, value)
    rows = rows.where(F.col(key).isNotNull() & F.col(TS).isNotNull()).withColumn("fecha", event_date(TS))
    following = F.lead("fecha").over(Window.partitionBy(key).orderBy("fecha"))
    # The last row of a date comes first in the key's next date.
    carried = (rows.groupBy(key, "fecha").agg(F.max(mark).alias("_last")).withColumn("fecha", following).where("fecha IS NOT NULL")
               .select(key, "fecha", "_last.*", F.lit(True).alias("_carried")))
    within = Window.partitionBy(key, "fecha").orderBy(TS, value)
    return (rows.withColumn("_carried", F.lit(False)).unionByName(carried)
            .withColumn("anterior", F.lag(mark).over(within)).where(~F.col("_carried")).drop("_carried"))


def bus_runs(taps: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """Runs of each bus: operating marks on one route with no longer pause between them.

    Runs may cross midnight. Rows without a route are left out; repeated rows and
    the letter case of route codes change nothing.
    """
    def starts(begin: str, end: str, order) -> Column:
        """1 for a row that does not go on with the run of the row before."""
        goes_on = (F.lag(ROUTE).over(order) == F.col(ROUTE)) & (F.col(begin) <= F.lag(end).over(order) + minutes(pause_minutes))
        return F.when(goes_on, 0).otherwise(1).cast("long")

    tasks = tasks_for(taps)
    marks = (taps.where(operating_event() & F.col("idsam").isNotNull() & F.col(TS).isNotNull() & F.col(ROUTE).isNotNull())
             .select("idsam", TS, upper_code(ROUTE).alias(ROUTE)).distinct()
             .withColumn("fecha", event_date(TS)).repartition(tasks, "idsam", "fecha"))
    in_day = Window.partitionBy("idsam", "fecha").orderBy(TS, ROUTE)
    # Runs within each day first; then those that go on after midnight are put together.
    parts = (marks.withColumn("_starts", starts(TS, TS, in_day)).withColumn("_part", F.sum("_starts").over(in_day))
             .groupBy("idsam", "fecha", "_part", ROUTE)
             .agg(F.min(TS).alias("inicio"), F.max(TS).alias("fin"), F.count("*").alias("marcas"))
             .repartition(tasks, "idsam"))
    in_order = Window.partitionBy("idsam").orderBy("fecha", "_part")
    return (parts.withColumn("_starts", starts("inicio", "fin", in_order)).withColumn("_run", F.sum("_starts").over(in_order))
            .groupBy("idsam", ROUTE, "_run")
            .agg(F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("marcas").alias("marcas"))
            .drop("_run"))


def route_headways(taps: DataFrame) -> DataFrame:
    """Gaps in seconds between buses' first validations per route, date and hour; NULL for a single bus."""
    hour = [ROUTE, "fecha", "hora"]
    first = (taps.where(fare_validation() & F.col(ROUTE).isNotNull())
             .groupBy(upper_code(ROUTE).alias(ROUTE), event_date(TS).alias("fecha"), event_hour(TS).alias("hora"), "idsam")
             .agg(F.min(TS).alias("_first")))
    # Seconds within the hour, so that no time zone takes part.
    second = F.minute("_first") * 60 + F.date_part(F.lit("SECOND"), "_first")
    gap = (F.col("_second") - F.lag("_second").over(Window.partitionBy(*hour).orderBy("_second"))).cast("double")
    return (first.withColumn("_second", second).withColumn("_gap", gap).groupBy(*hour)
            .agg(F.count("*").alias("buses"), F.avg("_gap").alias("intervalo_medio_seg"),
                 F.min("_gap").alias("intervalo_min_seg"), F.max("_gap").alias("intervalo_max_seg")))


def card_validations(taps: DataFrame) -> DataFrame:
    """One validation per card and instant: the one uploaded last, then the smallest route."""
    chosen = F.min(F.struct(latest_first("fechahoracarga").alias("late"), upper_code(ROUTE).alias(ROUTE)))
    return (taps.where(fare_validation() & F.col(CARD).isNotNull() & F.col(ROUTE).isNotNull())
            .groupBy(CARD, TS).agg(chosen.alias("_row")).select(CARD, TS, F.col(f"_row.{ROUTE}").alias(ROUTE)))


def card_transfers(taps: DataFrame, limit_minutes: int = 60) -> DataFrame:
    """Successive validations of one card on two routes, at most the limit apart, per date and route pair."""
    return (with_previous(card_validations(taps), CARD, ROUTE)
            .where((F.col(f"anterior.{ROUTE}") != F.col(ROUTE))
                   & (F.col(TS) <= F.col(f"anterior.{TS}") + minutes(limit_minutes)))
            .groupBy("fecha", F.col(f"anterior.{ROUTE}").alias("ruta_origen"), F.col(ROUTE).alias("ruta_destino"), CARD)
            .agg(F.count("*").alias("_n"))
            .groupBy("fecha", "ruta_origen", "ruta_destino")
            .agg(F.sum("_n").alias("transbordos"), F.count("*").alias("tarjetas")))


def place_at_stops(events: DataFrame, arrivals: DataFrame, limit_minutes: int = 10) -> DataFrame:
    """Add ``id_parada`` and ``sentido``: the stop each event's bus last reached within the limit.

    Events and arrivals meet in slots as long as the limit; an arrival also enters the
    next slot, so a busy bus is spread over many groups and no pairs are formed.
    """
    def slot(ts: str) -> Column:
        minute = F.unix_date(event_date(ts)) * 1440 + event_hour(ts) * 60 + F.minute(ts)
        return F.floor(minute / limit_minutes)

    first = F.min(F.struct("id_parada", F.col("sentido").isNull().alias("none"), "sentido"))
    stops = (arrivals.groupBy("idsam", F.col("fechahora_llegada").alias(TS)).agg(first.alias("_stop"))
             .select("idsam", TS, F.struct(F.col(TS).alias("at"), "_stop.id_parada", "_stop.sentido").alias("_stop"),
                     F.explode(F.array(slot(TS), slot(TS) + 1)).alias("_slot")))
    so_far = (Window.partitionBy("idsam", "_slot").orderBy(TS, F.col("_stop").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = F.col("_seen.at") >= F.col(TS) - minutes(limit_minutes)
    return (events.withColumn("_slot", slot(TS)).unionByName(stops, allowMissingColumns=True)
            .withColumn("_seen", F.last("_stop", ignorenulls=True).over(so_far))
            .where(F.col("_stop").isNull())
            .select(*events.columns, F.when(near, F.col("_seen.id_parada")).alias("id_parada"),
                    F.when(near, F.col("_seen.sentido")).alias("sentido")))


def stop_boardings(taps: DataFrame, arrivals: DataFrame, stops: DataFrame, limit_minutes: int = 10) -> DataFrame:
    """Boardings per date, stop and direction; those without an arrival count under a NULL stop."""
    boardings = taps.where(fare_validation()).select("idsam", TS, CARD).distinct()
    names = stops.groupBy("id_parada").agg(F.min("nombre").alias("nombre"))
    return (place_at_stops(boardings, arrivals, limit_minutes)
            .groupBy(event_date(TS).alias("fecha"), "id_parada", "sentido").agg(F.count("*").alias("subidas"))
            .join(bounded_broadcast(names), "id_parada", "left")
            .select("fecha", "id_parada", "sentido", "nombre", "subidas"))


def inferred_rides(taps: DataFrame, arrivals: DataFrame, stops: DataFrame, route_stops: DataFrame, *periods: Column,
                   limit_minutes: int = 10, walk_metres: int = 2_000) -> DataFrame:
    """Boardings per period, route and stop with ``_from``, the stop's place on the route, and ``_end``, where the rider got off.

    A card's boardings on one date form a chain whose last is followed by the first. A rider
    gets off at the later stop of the route that is nearest to the next boarding's stop; where no
    stop fits, ``_end`` is NULL. Boardings are counted per route and pair of stops before the
    search, which then works on combinations of the fixed network only.
    """
    rows = (taps.where(fare_validation() & F.col(CARD).isNotNull() & F.col(ROUTE).isNotNull())
            .groupBy("idsam", TS, CARD, upper_code(ROUTE).alias(ROUTE)).agg(F.max("fechahoracarga").alias("_loaded")))
    chosen = F.min(F.struct(latest_first("_loaded").alias("late"), ROUTE, "idsam", "id_parada"))
    boardings = (place_at_stops(rows, arrivals, limit_minutes).where(F.col("id_parada").isNotNull())
                 .groupBy(CARD, TS).agg(chosen.alias("_row"))
                 .select(CARD, TS, event_date(TS).alias("fecha"), F.col(f"_row.{ROUTE}").alias(ROUTE),
                         F.col("_row.id_parada").alias("origen")))
    chain = Window.partitionBy(CARD, "fecha").orderBy(TS)
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.when(F.count("*").over(whole) > 1, F.coalesce(F.lead("origen").over(chain), F.first("origen").over(whole)))
    legs = (boardings.withColumn("_next", following)
            .groupBy(*periods, ROUTE, "origen", "_next").agg(F.count("*").alias("viajes")))

    places = stops.groupBy("id_parada").agg(F.min(F.struct("x_m", "y_m")).alias("_place"))
    line = route_stops.select(upper_code("ruta_hex").alias(ROUTE), "orden", "id_parada").distinct()
    boarded = line.groupBy(ROUTE, F.col("id_parada").alias("origen")).agg(F.min("orden").alias("_from"))
    aims = places.select(F.col("id_parada").alias("_next"), F.col("_place").alias("_aim"))
    across, up = F.col("_place.x_m") - F.col("_aim.x_m"), F.col("_place.y_m") - F.col("_aim.y_m")
    ends = (legs.select(ROUTE, "origen", "_next").distinct()
            .join(boarded, [ROUTE, "origen"]).join(aims, "_next")
            .join(line.join(places, "id_parada"), ROUTE)
            .withColumn("_far", across * across + up * up)
            .where((F.col("orden") > F.col("_from")) & (F.col("_far") <= walk_metres ** 2))
            .groupBy(ROUTE, "origen", "_next", "_from").agg(F.min(F.struct("_far", "orden", "id_parada")).alias("_end")))
    return legs.join(ends, [ROUTE, "origen", "_next"], "left")


def stop_trips(taps: DataFrame, arrivals: DataFrame, stops: DataFrame, route_stops: DataFrame,
               limit_minutes: int = 10, walk_metres: int = 2_000) -> DataFrame:
    """Trips between boarding stop and inferred alighting stop per day type."""
    return (inferred_rides(taps, arrivals, stops, route_stops, day_type("fecha").alias("tipo_dia"),
                           limit_minutes=limit_minutes, walk_metres=walk_metres)
            .groupBy("tipo_dia", "origen", F.col("_end.id_parada").alias("destino")).agg(F.sum("viajes").alias("viajes")))


def route_loads(taps: DataFrame, arrivals: DataFrame, stops: DataFrame, route_stops: DataFrame, limit_minutes: int = 10) -> DataFrame:
    """Riders who get on, get off and stay aboard at every stop of a route, per day type and hour of boarding.

    Only rides with an inferred end count. ``carga_media`` is the mean load over the dates of the day
    type that have a boarding placed at a stop.
    """
    rides = (inferred_rides(taps, arrivals, stops, route_stops, day_type("fecha").alias("tipo_dia"), event_hour(TS).alias("hora"),
                            limit_minutes=limit_minutes).where("_end IS NOT NULL"))
    group = [ROUTE, "tipo_dia", "hora"]
    none = F.lit(0).cast("long")
    ends = F.inline(F.array(F.struct(F.col("_from").alias("orden"), F.col("viajes").alias("_on"), none.alias("_off")),
                            F.struct(F.col("_end.orden").alias("orden"), none.alias("_on"), F.col("viajes").alias("_off"))))
    moves = (rides.select(*group, ends).groupBy(*group, "orden")
             .agg(F.sum("_on").alias("subidas"), F.sum("_off").alias("bajadas")))
    line = route_stops.groupBy(upper_code("ruta_hex").alias(ROUTE), "orden").agg(F.min("id_parada").alias("id_parada"))
    # Every stop of the route joins as a row without riders.
    served = moves.select(*group).distinct().join(bounded_broadcast(line), ROUTE)
    stops_served = (served.unionByName(moves, allowMissingColumns=True).groupBy(*group, "orden")
                    .agg(F.min("id_parada").alias("id_parada"), F.coalesce(F.sum("subidas"), none).alias("subidas"),
                         F.coalesce(F.sum("bajadas"), none).alias("bajadas")))
    placed = place_at_stops(taps.where(fare_validation()).select("idsam", TS).distinct(), arrivals, limit_minutes)
    dates = (placed.where("id_parada IS NOT NULL").select(event_date(TS).alias("fecha")).distinct()
             .groupBy(day_type("fecha").alias("tipo_dia")).agg(F.count("*").alias("_dates")))
    so_far = Window.partitionBy(*group).orderBy("orden")
    return (stops_served.withColumn("a_bordo", F.sum(F.col("subidas") - F.col("bajadas")).over(so_far))
            .join(F.broadcast(dates), "tipo_dia")  # three day types at most
            .select(*group, "orden", "id_parada", "subidas", "bajadas", "a_bordo", (F.col("a_bordo") / F.col("_dates")).alias("carga_media")))


def holiday_levels(taps: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each route's buses on holidays beside its mean on the month's other Sundays and weekdays.

    Operating days without a bus of the route count as zero; a mean over no day is NULL.
    """
    month = F.trunc("fecha", "month")
    free = bounded_broadcast(holidays.select("fecha").where(F.col("fecha").isNotNull()).distinct().withColumn("_free", F.lit(True)))
    days = taps.select(event_date(TS).alias("fecha")).distinct().join(free, "fecha", "left").withColumn("_month", month)
    sunday = F.col("_free").isNull() & (F.dayofweek("fecha") == 1)
    weekday = F.col("_free").isNull() & F.dayofweek("fecha").between(2, 6)
    lengths = days.groupBy("_month").agg(F.count_if(sunday).alias("_sundays"), F.count_if(weekday).alias("_weekdays"))
    buses = (taps.where(operating_event() & F.col(ROUTE).isNotNull())
             .select(event_date(TS).alias("fecha"), upper_code(ROUTE).alias(ROUTE), "idsam").distinct()
             .groupBy("fecha", ROUTE).agg(F.count("*").alias("_buses"))
             .join(free, "fecha", "left").withColumn("_month", month))
    usual = buses.groupBy("_month", ROUTE).agg(
        F.coalesce(F.sum(F.when(sunday, F.col("_buses"))), F.lit(0)).alias("_on_sundays"),
        F.coalesce(F.sum(F.when(weekday, F.col("_buses"))), F.lit(0)).alias("_on_weekdays"))
    return (days.where("_free").select("fecha", "_month").join(usual, "_month").join(lengths, "_month")
            .join(buses.where("_free").select("fecha", ROUTE, "_buses"), ["fecha", ROUTE], "left")
            .select("fecha", ROUTE, F.coalesce("_buses", F.lit(0)).alias("buses_feriado"),
                    F.try_divide("_on_sundays", "_sundays").alias("buses_domingo"),
                    F.try_divide("_on_weekdays", "_weekdays").alias("buses_laborable")))


def fare_copies(taps: DataFrame) -> DataFrame:
    """Rows that move money: ``idsam``, ``consecutivoevento``, ``fechahoracarga`` and ``_copy``, smallest for the copy that counts.

    Of an event's copies the one uploaded last counts, then the largest amount.
    """
    amount = F.col("montoevento")
    copy = F.struct(latest_first("fechahoracarga").alias("late"), (-amount).alias("less"),
                    F.col(ROUTE).isNull().alias("none"), F.col(ROUTE), F.col(TS))
    return (taps.where((amount < 0) | ((F.col("tipoevento") == 4) & amount.isNotNull()))
            .select("idsam", "consecutivoevento", "fechahoracarga", copy.alias("_copy")))


def route_owners(catalogue: DataFrame, companies: DataFrame) -> DataFrame:
    """``_route`` (upper case), ``cod_catalogo`` and ``eot_nombre`` of routes that belong to one company."""
    names = companies.where("cod_catalogo IS NOT NULL").groupBy("cod_catalogo").agg(F.min("eot_nombre").alias("eot_nombre"))
    return (catalogue.select(upper_code("ruta_hex").alias("_route"), F.col("id_eot_catalogo").alias("cod_catalogo"))
            .join(names, "cod_catalogo").groupBy("_route")
            .agg(F.min("cod_catalogo").alias("cod_catalogo"), F.max("cod_catalogo").alias("_other"), F.min("eot_nombre").alias("eot_nombre"))
            .where("cod_catalogo = _other").drop("_other"))


def fare_settlement(taps: DataFrame, catalogue: DataFrame, companies: DataFrame) -> DataFrame:
    """Charges and reversals per company and date, each event once.

    Money on routes with no company or several is kept under a NULL company, so the totals add
    up to all events.
    """
    money = "decimal(28,2)"
    events = (fare_copies(taps).groupBy("idsam", "consecutivoevento").agg(F.min("_copy").alias("_copy"))
              .select(event_date(F.col(f"_copy.{TS}")).alias("fecha"), upper_code(F.col(f"_copy.{ROUTE}")).alias("_route"),
                      (-F.col("_copy.less")).alias("_amount")))
    charged = F.sum(F.when(F.col("_amount") >= 0, F.col("_amount")).otherwise(0)).cast(money)
    reversed_ = F.sum(F.when(F.col("_amount") < 0, F.col("_amount")).otherwise(0)).cast(money)
    return (events.join(bounded_broadcast(route_owners(catalogue, companies)), "_route", "left").groupBy("fecha", "cod_catalogo", "eot_nombre")
            .agg(charged.alias("cobros"), reversed_.alias("reversos"))
            .withColumn("neto", (F.col("cobros") + F.col("reversos")).cast(money)))


def settlement_changes(taps: DataFrame, catalogue: DataFrame, companies: DataFrame, closing_day: int = 6) -> DataFrame:
    """Each month's net fares per company as known when the month was settled, and as known now.

    A month is settled at the start of a day of the next month, from the rows uploaded by then. A
    later copy can move an event to another company or month, so the copy that counted is
    chosen for every month in which the event has one.
    """
    event = ["idsam", "consecutivoevento"]
    month = F.trunc(event_date(F.col(f"_copy.{TS}")), "month")
    copies = fare_copies(taps)
    now = copies.groupBy(*event).agg(F.min("_copy").alias("_copy")).select(month.alias("mes"), "_copy", F.lit(False).alias("_settled"))
    closing = F.date_add(F.add_months("mes", 1), closing_day - 1).cast("timestamp_ntz")
    settled = (copies.join(copies.select(*event, month.alias("mes")).distinct(), event).where(F.col("fechahoracarga") < closing)
               .groupBy(*event, "mes").agg(F.min("_copy").alias("_copy")).where(month == F.col("mes"))
               .select("mes", "_copy", F.lit(True).alias("_settled")))
    amount, money = -F.col("_copy.less"), "decimal(28,2)"
    net = [F.coalesce(F.sum(F.when(F.col("_settled") == flag, amount)), F.lit(0)).cast(money).alias(name) for flag, name in ((True, "neto_cierre"), (False, "neto_actual"))]
    return (now.unionByName(settled).withColumn("_route", upper_code(F.col(f"_copy.{ROUTE}")))
            .join(bounded_broadcast(route_owners(catalogue, companies)), "_route", "left")
            .groupBy("mes", "cod_catalogo", "eot_nombre").agg(*net)
            .withColumn("ajuste", (F.col("neto_actual") - F.col("neto_cierre")).cast(money)))
