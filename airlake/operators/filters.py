"""Row filters and fan-out over flight endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def touches_any(hubs: Sequence[str], a: str = "BOARDING_KOR", b: str = "ARRIVED_KOR") -> Column:
    """True when either endpoint equals one of ``hubs`` exactly."""
    return F.col(a).isin(*hubs) | F.col(b).isin(*hubs)


def endpoint_filter(df: DataFrame, hubs: Sequence[str], a: str = "BOARDING_KOR", b: str = "ARRIVED_KOR") -> DataFrame:
    """Rows with either endpoint in ``hubs`` (null endpoints never match)."""
    return df.filter(F.coalesce(touches_any(hubs, a, b), F.lit(False)))


def hub_fanout(
    df: DataFrame,
    hubs: Sequence[str],
    a: str = "BOARDING_KOR",
    b: str = "ARRIVED_KOR",
    out: str = "target_airport",
) -> DataFrame:
    """One row per input row and hub it touches, tagged with the hub.

    A row between two hubs gives two rows, the same hub at both ends one, no
    hub none. One scan and a narrow explode: no union of per-hub filters.
    """
    hub_array = F.array(*[F.lit(h) for h in hubs])
    touched = F.filter(hub_array, lambda h: (h == F.col(a)) | (h == F.col(b)))
    return df.withColumn(out, F.explode(touched))


def sentinel_to_null(c: str, sentinel: str = "nan") -> Column:
    """The text ``nan`` (or another sentinel) read as a missing value."""
    return F.when(F.col(c) != sentinel, F.col(c))
