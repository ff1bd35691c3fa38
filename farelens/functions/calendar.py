"""Calendar arithmetic for service reports.

Day types follow the operator's convention: ``lun_vie`` is Monday to Friday,
``sab`` Saturday and ``dom`` Sunday; holidays are not special. Periods are the
previous complete calendar year, month and Monday-based week before a run date.
Bounds are computed once on the driver from the run date, so every job of a
run agrees on them and the filters reach the Parquet scan as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-type labels, in the order reports list them.
WEEKDAYS, SATURDAY, SUNDAY = "lun_vie", "sab", "dom"
DAY_TYPES = (WEEKDAYS, SATURDAY, SUNDAY)

# Period labels of the regularity measures.
YEAR, MONTH, WEEK = "anual", "mensual", "semanal"
PERIOD_NAMES = (YEAR, MONTH, WEEK)


def event_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def event_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, as an int."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def day_of_week(d: Column | str) -> Column:
    """Day of week with Sunday 0, Monday 1, ..., Saturday 6."""
    return (F.dayofweek(F.col(d) if isinstance(d, str) else d) - 1).cast("int")


def day_type(d: Column | str) -> Column:
    """``lun_vie``, ``sab`` or ``dom`` for a date; NULL for a NULL date."""
    dow = F.dayofweek(F.col(d) if isinstance(d, str) else d)
    return (F.when(dow == 7, F.lit(SATURDAY))
            .when(dow == 1, F.lit(SUNDAY))
            .when(dow.isNotNull(), F.lit(WEEKDAYS)))


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal, so no result depends on the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    # From text: a Python datetime would first be read in the process's own time zone.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)`` with a label."""

    name: str
    start: dt.date
    end: dt.date

    def contains(self, d: Column) -> Column:
        return (d >= F.lit(self.start)) & (d < F.lit(self.end))

    def ts_filter(self, ts: Column) -> Column:
        return (ts >= ts_literal(self.start)) & (ts < ts_literal(self.end))


def week_start(d: dt.date) -> dt.date:
    """Monday of the week of ``d``."""
    return d - dt.timedelta(days=d.weekday())


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic (``d`` must be the first of a month)."""
    index = d.year * 12 + d.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def current_period_starts(as_of: dt.date) -> dict[str, dt.date]:
    """Start of the year, month and week that contain the run date."""
    return {YEAR: dt.date(as_of.year, 1, 1), MONTH: month_start(as_of), WEEK: week_start(as_of)}


def previous_periods(as_of: dt.date, names=PERIOD_NAMES) -> list[Period]:
    """The previous complete year, month and Monday-based week before ``as_of``."""
    starts = current_period_starts(as_of)
    spans = {
        YEAR: Period(YEAR, dt.date(as_of.year - 1, 1, 1), starts[YEAR]),
        MONTH: Period(MONTH, add_months(starts[MONTH], -1), starts[MONTH]),
        WEEK: Period(WEEK, starts[WEEK] - dt.timedelta(days=7), starts[WEEK]),
    }
    return [spans[n] for n in names]


def restrict_event_days(df, first: dt.date, last: dt.date):
    """Keep only the event-date partitions ``first .. last`` when ``df`` has them.

    A feed stored partitioned by event date (:data:`farelens.schemas.EVENT_DAY`)
    is pruned to those folders; callers still apply their exact time filter,
    so on an unpartitioned feed this is a no-op.
    """
    from ..schemas import EVENT_DAY
    if EVENT_DAY not in df.columns:
        return df
    return df.where(F.col(EVENT_DAY).between(F.lit(first), F.lit(last)))


def restrict_to_periods(df, periods: list["Period"]):
    """Keep only the event-date partitions inside one of ``periods`` when ``df`` has them.

    Like :func:`restrict_event_days`, but folders between the periods are skipped too.
    """
    from ..schemas import EVENT_DAY
    if not periods or EVENT_DAY not in df.columns:
        return df
    return df.where(_in_any(F.col(EVENT_DAY), periods, F.lit))


def covering_filter(ts: Column, periods: list[Period]) -> Column:
    """OR of the periods' timestamp ranges, with overlapping ranges merged.

    Each range becomes a pair of literal comparisons on the raw timestamp, which
    Parquet row-group statistics can use to skip data.
    """
    return _in_any(ts, periods, ts_literal)


def _in_any(value: Column, periods: list[Period], literal) -> Column:
    ranges = sorted((p.start, p.end) for p in periods)
    merged: list[list[dt.date]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    cond = None
    for start, end in merged:
        part = (value >= literal(start)) & (value < literal(end))
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)


def period_labels(d: Column, periods: list[Period]) -> Column:
    """Array of the labels of every period containing date ``d``.

    Periods can overlap (last week inside last month), so a row may belong to
    several; exploding this array keeps every membership.
    """
    return F.filter(F.array(*[F.when(p.contains(d), F.lit(p.name)) for p in periods]),
                    lambda x: x.isNotNull())


def month_periods(first: dt.date, last: dt.date) -> list[Period]:
    """Calendar months from the month of ``first`` through the month of ``last``."""
    out, m = [], month_start(first)
    while m <= last:
        nxt = add_months(m, 1)
        out.append(Period(m.isoformat(), m, nxt))
        m = nxt
    return out
