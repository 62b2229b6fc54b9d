"""Expressions over parking lot snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.functions.clocks import ColumnOrName, _c

# Congestion labels of the parking feeds: free, busy, full.
FREE, BUSY, FULL = "원활", "혼잡", "만차"


def percent_degree(text: ColumnOrName, compat: bool = False) -> Column:
    """Integer degree from reported text such as ``87.5%``, capped at 100.

    All leading digits are read (``100%`` gives 100, ``87.5%`` gives 87); no
    leading digit gives null. ``compat=True`` reads only the first two
    characters, for degrees kept in that form (``100%`` gives 10, ``5%``
    gives null).
    """
    t = _c(text)
    if compat:
        digits = F.substring(t, 1, 2)
        value = F.when(digits.rlike("^[0-9]{2}$"), digits.try_cast("long"))
    else:
        digits = F.regexp_extract(t, r"^([0-9]+)", 1)
        value = F.when(digits != "", digits.try_cast("long"))
    return F.when(value.isNotNull(), F.least(value, F.lit(100).cast("long")))


def occupancy_percent(occupied: ColumnOrName, capacity: ColumnOrName) -> Column:
    """occupied / capacity * 100 in double precision; null for zero capacity."""
    o, c = _c(occupied), _c(capacity)
    return F.when(c != 0, (o.cast("double") / c.cast("double")) * 100.0)


def congestion_label(d: ColumnOrName) -> Column:
    """Free up to 90, busy up to 95, full above; null when d is null."""
    d = _c(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= 90, F.lit(FREE))
        .when(d <= 95, F.lit(BUSY))
        .otherwise(F.lit(FULL))
    )


def congestion_degree(d: ColumnOrName) -> Column:
    """Degree after labelling: 100 when full, else d truncated."""
    d = _c(d)
    return F.when(d > 95, F.lit(100).cast("long")).otherwise(F.when(d.isNotNull(), d.try_cast("long")))


def packed_snapshot_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` and ``HH:mm:ss`` to the integer ``yyyyMMddHHmmss``."""
    digits = F.regexp_replace(F.concat(_c(date_text), _c(time_text)), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def snapshot_time_prefix(text: ColumnOrName) -> Column:
    """First 14 characters of ``yyyyMMddHHmmss.fff`` as an integer."""
    return F.substring(_c(text), 1, 14).try_cast("long")


def snapshot_wall_clock(datetm: ColumnOrName) -> Column:
    """Integer ``yyyyMMddHHmmss`` to TIMESTAMP_NTZ, null unless a real time."""
    t = _c(datetm).cast("string")
    ok = t.rlike("^[0-9]{12}[0-5][0-9]$")  # second 60 would count as the next minute
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.substring(t, 1, 4).try_cast("int"),
            F.substring(t, 5, 2).try_cast("int"),
            F.substring(t, 7, 2).try_cast("int"),
            F.substring(t, 9, 2).try_cast("int"),
            F.substring(t, 11, 2).try_cast("int"),
            F.substring(t, 13, 2).try_cast("int"),
        ),
    )


def five_minute_slot(wall_clock: ColumnOrName) -> Column:
    """Start of the 5-minute slot holding a wall-clock time (TIMESTAMP_NTZ)."""
    w = _c(wall_clock)
    minute_of_day = F.hour(w) * 60 + F.minute(w)
    slot = minute_of_day - minute_of_day % 5
    return F.timestamp_add("MINUTE", slot, F.to_date(w).cast("timestamp_ntz"))
