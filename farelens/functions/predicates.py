"""Event predicates shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .calendar import ts_literal

# Event codes: 4 is a fare validation; 4 or 8 shows the device was operating.
VALIDATION = 4
OPERATING_EVENTS = (4, 8)
# Fare products counted as paid validations (compared case-sensitively).
VALIDATION_PRODUCTS = ("4d4f", "4553")


def operating_event(code: Column | str = "tipoevento", codes=OPERATING_EVENTS) -> Column:
    col = F.col(code) if isinstance(code, str) else code
    return col.isin(*codes)


def fare_validation(code: Column | str = "tipoevento", product: Column | str = "idproducto",
                    event_type: int = VALIDATION, products=VALIDATION_PRODUCTS) -> Column:
    """Validation events of the counted fare products, exact text match."""
    c = F.col(code) if isinstance(code, str) else code
    p = F.col(product) if isinstance(product, str) else product
    return (c == F.lit(event_type)) & p.isin(*products)


def day_window(ts: Column, day: dt.date, bounds: str = "closed") -> Column:
    """Events of one calendar day.

    ``closed`` covers 00:00:00 through 23:59:59.000 inclusive, the way the
    published report counts, so the rest of the last second is left out.
    ``half_open`` covers the whole day, ``[00:00, next 00:00)``.
    """
    start = ts_literal(day)
    if bounds == "closed":
        return ts.between(start, ts_literal(dt.datetime.combine(day, dt.time(23, 59, 59))))
    if bounds == "half_open":
        return (ts >= start) & (ts < ts_literal(day + dt.timedelta(days=1)))
    raise ValueError(f"unknown bounds {bounds!r}")


def previous_day_window(ts: Column, as_of: dt.date, bounds: str = "closed") -> Column:
    """The day before the run date.

    ``closed`` runs from the previous midnight to the run date's midnight, both
    included, so an event at exactly 00:00:00 of the run date counts.
    ``half_open`` leaves that instant out.
    """
    lo = ts_literal(as_of - dt.timedelta(days=1))
    hi = ts_literal(as_of)
    if bounds == "closed":
        return ts.between(lo, hi)
    if bounds == "half_open":
        return (ts >= lo) & (ts < hi)
    raise ValueError(f"unknown bounds {bounds!r}")
