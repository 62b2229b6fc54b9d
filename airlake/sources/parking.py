"""Parking lot polls (XML) as lot snapshot rows.

Gimpo and Jeju report their own congestion label and degree text. Incheon
reports occupied and total spaces per floor, and the label and degree are
derived from them. Both become the same seven lot fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import parking as P
from airlake.sources.xml_pages import feed_items, items_at_any_depth

REPORTED_AIRPORTS = ("GMP", "CJU")
DERIVED_AIRPORTS = ("INT",)
# Name of the Incheon airport in the parking tables.
INCHEON_NAME = "인천국제공항"

REPORTED_FIELDS = [
    "airportKor", "parkingAirportCodeName", "parkingCongestion", "parkingCongestionDegree",
    "parkingOccupiedSpace", "parkingTotalSpace", "sysGetdate", "sysGettime",
]
DERIVED_FIELDS = ["floor", "parking", "parkingarea", "datetm"]
POLL_COLUMNS = ["request_id", "airport_code", "polled_at"]
LOT_COLUMNS = [
    "airportKor", "parkingAirportCodeName", "parkingCongestion", "parkingCongestionDegree",
    "parkingOccupiedSpace", "parkingTotalSpace", "datetm",
]


def reported_lots(polls: DataFrame, compat_degree: bool = False, keep: Sequence[str] = POLL_COLUMNS) -> DataFrame:
    """Gimpo and Jeju items at body/items/item."""
    p = polls.filter(F.col("airport_code").isin(*REPORTED_AIRPORTS))
    it = feed_items(p, REPORTED_FIELDS, keep=keep)
    return it.select(
        *keep,
        "airportKor", "parkingAirportCodeName", "parkingCongestion",
        P.percent_degree("parkingCongestionDegree", compat=compat_degree).alias("parkingCongestionDegree"),
        F.col("parkingOccupiedSpace").try_cast("long").alias("parkingOccupiedSpace"),
        F.col("parkingTotalSpace").try_cast("long").alias("parkingTotalSpace"),
        P.packed_snapshot_time("sysGetdate", "sysGettime").alias("datetm"),
    )


def derived_lots(polls: DataFrame, keep: Sequence[str] = POLL_COLUMNS) -> DataFrame:
    """Incheon items at any depth, with congestion derived from the counts."""
    p = polls.filter(F.col("airport_code").isin(*DERIVED_AIRPORTS))
    it = items_at_any_depth(p, DERIVED_FIELDS, keep=keep)
    occupied = F.col("parking").try_cast("long")
    total = F.col("parkingarea").try_cast("long")
    d = P.occupancy_percent(occupied, total)
    return it.select(
        *keep,
        F.lit(INCHEON_NAME).alias("airportKor"),
        F.col("floor").alias("parkingAirportCodeName"),
        P.congestion_label(d).alias("parkingCongestion"),
        P.congestion_degree(d).alias("parkingCongestionDegree"),
        occupied.alias("parkingOccupiedSpace"),
        total.alias("parkingTotalSpace"),
        P.snapshot_time_prefix("datetm").alias("datetm"),
    )


def parking_lots(polls: DataFrame, keep: Sequence[str] = POLL_COLUMNS) -> DataFrame:
    """Lot rows of every usable poll (HTTP 200, well-formed), repeats kept, each with the poll's columns ``keep``."""
    ok = polls.filter(F.col("http_status") == 200)
    return reported_lots(ok, keep=keep).unionByName(derived_lots(ok, keep=keep))
