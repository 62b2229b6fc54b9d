"""Korean wall clock conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.functions.clocks import ColumnOrName, _c

KST = "Asia/Seoul"


def to_kst(instant: ColumnOrName) -> Column:
    """A TIMESTAMP instant as Korean wall clock (TIMESTAMP_NTZ).

    ``convert_timezone`` reads its input in the session zone and converts to
    Seoul, so the result is the same whatever the session zone is.
    """
    return F.convert_timezone(None, F.lit(KST), _c(instant))


def epoch_hour(instant: ColumnOrName) -> Column:
    """Whole UTC hours since the epoch of an instant."""
    return F.floor(F.unix_seconds(_c(instant)) / 3600).cast("long")
