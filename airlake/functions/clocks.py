"""Column expressions over packed clocks, dates and minute strings.

Flight clocks are integers packed as ``HHmm`` (``605`` is 06:05; ``0`` means
missing where a delay guards it). Weather minutes are text packed as
``yyyyMMddHHmm``. Everything here is a native expression, so it stays inside
whole-stage code generation; invalid values become null through ``try_``
functions instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.functions.numbers import decimal_number

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(x: ColumnOrName) -> Column:
    """x div 100 (truncating integer division)."""
    x = _c(x)
    return ((x - x % 100) / 100).cast("long")


def clock_minute(x: ColumnOrName) -> Column:
    """x mod 100."""
    return _c(x) % 100


def clock_minutes(x: ColumnOrName) -> Column:
    """mins(x) = 60 * (x div 100) + x mod 100, with no validity check."""
    return clock_hour(x) * 60 + clock_minute(x)


def valid_clock(x: ColumnOrName) -> Column:
    """True for a real time of day: 0 to 2359 with at most 59 minutes."""
    x = _c(x)
    return x.isNotNull() & (x >= 0) & (x <= 2359) & (x % 100 <= 59)


def coerce_clock(text: ColumnOrName) -> Column:
    """Clock text to an integer: read as a decimal number and truncated.

    ``0605`` and ``605.0`` give 605; empty, absent, non-finite or unparseable
    text (``06:05``) gives 0.
    """
    d = decimal_number(_c(text))
    finite = d.isNotNull() & (F.abs(d) < F.lit(9.2e18))
    return F.coalesce(F.when(finite, d).try_cast("long"), F.lit(0).cast("long"))


def delay_sched_minus_est(std: ColumnOrName = "STD", etd: ColumnOrName = "ETD") -> Column:
    """mins(STD) - mins(ETD) as a double; 0 when either clock is 0.

    Late departures are negative and there is no midnight wrap.
    """
    std, etd = _c(std), _c(etd)
    return (
        F.when((std == 0) | (etd == 0), F.lit(0.0))
        .otherwise((clock_minutes(std) - clock_minutes(etd)).cast("double"))
    )


def delay_minutes(std: ColumnOrName = "STD", etd: ColumnOrName = "ETD") -> Column:
    """mins(ETD) - mins(STD) when both are valid clocks, else null."""
    std, etd = _c(std), _c(etd)
    return F.when(
        valid_clock(std) & valid_clock(etd), clock_minutes(etd) - clock_minutes(std)
    ).cast("long")


def delay_hhmm_diff(std: ColumnOrName = "STD", etd: ColumnOrName = "ETD") -> Column:
    """ETD - STD on the packed integers (09:55 to 10:00 gives 45)."""
    return (_c(etd) - _c(std)).cast("long")


def delay_category(delay: ColumnOrName) -> Column:
    """Delay band of whole minutes; the first matching band wins."""
    d = _c(delay)
    return (
        F.when(d.isNull(), F.lit("Unknown"))
        .when(d < 0, F.lit("~0"))
        .when(d <= 10, F.lit("0~10"))
        .when(d <= 20, F.lit("10~20"))
        .when(d <= 30, F.lit("20~30"))
        .otherwise(F.lit("30~"))
    )


def day_number(date: ColumnOrName) -> Column:
    """Days since 1970-01-01 of a DATE column (time-zone free)."""
    return F.unix_date(_c(date)).cast("long")


def departure_minute(date: ColumnOrName, clock: ColumnOrName) -> Column:
    """Minutes since 1970-01-01 00:00 of a date at a packed clock, or null."""
    clock = _c(clock)
    return F.when(valid_clock(clock), day_number(date) * 1440 + clock_minutes(clock))


def minute_to_ntz(epoch_minute: ColumnOrName) -> Column:
    """Minutes since the epoch to a TIMESTAMP_NTZ wall-clock value."""
    return F.timestamp_add(
        "MINUTE", _c(epoch_minute), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def departure_datetime(date: ColumnOrName, clock: ColumnOrName) -> Column:
    """A date at a packed clock as TIMESTAMP_NTZ; null unless the clock is valid."""
    return minute_to_ntz(departure_minute(date, clock))


def route_etd(ufid: ColumnOrName, clock: ColumnOrName) -> Column:
    """Date in the first 8 characters of UFID at a packed clock, as a UTC instant.

    Null when the date text or the clock is not valid.
    """
    ufid, clock = _c(ufid), _c(clock)
    ymd = F.substring(ufid, 1, 8)
    ok = ymd.rlike("^[0-9]{8}$") & valid_clock(clock)
    return F.when(
        ok,
        F.try_make_timestamp(
            F.substring(ymd, 1, 4).cast("int"),
            F.substring(ymd, 5, 2).cast("int"),
            F.substring(ymd, 7, 2).cast("int"),
            clock_hour(clock).cast("int"),
            clock_minute(clock).cast("int"),
            F.lit(0),
            F.lit("UTC"),
        ),
    )


def packed_minute_ntz(tm: ColumnOrName) -> Column:
    """``yyyyMMddHHmm`` text (characters 1-12 of TM) to TIMESTAMP_NTZ, or null."""
    t = F.substring(_c(tm), 1, 12)
    ok = t.rlike("^[0-9]{12}$")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.substring(t, 1, 4).cast("int"),
            F.substring(t, 5, 2).cast("int"),
            F.substring(t, 7, 2).cast("int"),
            F.substring(t, 9, 2).cast("int"),
            F.substring(t, 11, 2).cast("int"),
            F.lit(0),
        ),
    )


def packed_minute_number(tm: ColumnOrName) -> Column:
    """Minutes since the epoch of a valid ``yyyyMMddHHmm`` prefix, or null."""
    ts = packed_minute_ntz(tm)
    return F.when(
        ts.isNotNull(),
        day_number(F.to_date(ts)) * 1440 + F.hour(ts) * 60 + F.minute(ts),
    )


def packed_date(text: ColumnOrName) -> Column:
    """Characters 1-8 as a ``yyyyMMdd`` DATE, or null if not a real date."""
    t = F.substring(_c(text), 1, 8)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def date_text(text: ColumnOrName) -> Column:
    """Text that is exactly ``yyyyMMdd`` as a DATE, or null if it is not a real date."""
    t = _c(text)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def text_int(text: ColumnOrName, pos: int, length: int) -> Column:
    """The integer spelled by characters pos..pos+length-1, or null."""
    return F.substring(_c(text), pos, length).try_cast("long")
