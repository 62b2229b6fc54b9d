"""Expressions over weather observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.functions.clocks import ColumnOrName, _c


def scale_tenths(c: ColumnOrName) -> Column:
    """A measure reported in tenths of its unit, in whole units.

    Missing-value codes such as -999 are divided like any value; nulls stay null.
    """
    return _c(c) / 10


def whole_unit_weather(prefix: str = "") -> list[Column]:
    """WS10, HM, PA, TA, RN with wind, pressure, temperature and rain scaled.

    Humidity is a percentage and is left as it is.
    """
    p = prefix
    return [
        scale_tenths(f"{p}WS10").alias("WS10"),
        F.col(f"{p}HM").alias("HM"),
        scale_tenths(f"{p}PA").alias("PA"),
        scale_tenths(f"{p}TA").alias("TA"),
        scale_tenths(f"{p}RN").alias("RN"),
    ]
