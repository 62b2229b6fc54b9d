"""Dashboard tables over the raw layer.

* ``parking_occupancy_hourly``: per airport, lot and Korean hour, how full the
  lot was: snapshots, mean and peak occupancy (occupied / total, percent) and
  the share of snapshots labelled full.
* ``airline_delay_bands``: per airline and delay band, flight rows and their
  share of the airline's rows.
* ``route_delays``: per boarding city, arrival city and day, flight rows, how
  many have both clocks valid, their mean delay minutes and an approximate
  median (a bounded-memory sketch, so a busy route never gathers its rows in
  one task).

Each is a single aggregation with map-side combine; the delay bands add a
window over their (small) aggregated result only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import clocks as C
from airlake.functions.parking import FULL, occupancy_percent, snapshot_wall_clock
from airlake.plans.parking_ingest import raw_parking
from airlake.sources.tables import read_table


def parking_occupancy_hourly(lots: DataFrame) -> DataFrame:
    w = snapshot_wall_clock("datetm")
    hour = F.try_make_timestamp_ntz(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.lit(0), F.lit(0))
    pct = occupancy_percent("parkingOccupiedSpace", "parkingTotalSpace")
    rows = lots.select(
        "airportKor", "parkingAirportCodeName", hour.alias("kst_hour"), pct.alias("_pct"),
        (F.col("parkingCongestion") == FULL).cast("int").alias("_full"),
    )
    return rows.groupBy("airportKor", "parkingAirportCodeName", "kst_hour").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("_pct").alias("mean_occupancy_pct"),
        F.max("_pct").alias("peak_occupancy_pct"),
        F.avg("_full").alias("full_share"),
    )


def parking_occupancy_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy per lot and hour from every snapshot of the raw parking tables."""
    return parking_occupancy_hourly(raw_parking(read_table(spark, data_dir, "parking_polls")))


def airline_delay_bands(flights: DataFrame) -> DataFrame:
    airline = F.col("AIRLINE_KOREAN")
    dm = C.delay_minutes("STD", "ETD")
    counted = (
        flights.filter(airline.isNotNull() & (airline != "nan"))
        .select("AIRLINE_KOREAN", C.delay_category(dm).alias("DELAY_CATEGORY"))
        .groupBy("AIRLINE_KOREAN", "DELAY_CATEGORY")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("AIRLINE_KOREAN"))
    return counted.withColumn("share", F.col("rows") / total)


AIRLINE_DELAY_BANDS_SQL = """
WITH f AS (
  SELECT AIRLINE_KOREAN,
         CASE WHEN STD BETWEEN 0 AND 2359 AND STD % 100 <= 59 AND ETD BETWEEN 0 AND 2359 AND ETD % 100 <= 59
              THEN ((ETD - ETD % 100) // 100 * 60 + ETD % 100) - ((STD - STD % 100) // 100 * 60 + STD % 100)
         END AS dm
  FROM flight_records WHERE AIRLINE_KOREAN IS NOT NULL AND AIRLINE_KOREAN <> 'nan'
), b AS (
  SELECT AIRLINE_KOREAN,
         CASE WHEN dm IS NULL THEN 'Unknown' WHEN dm < 0 THEN '~0' WHEN dm <= 10 THEN '0~10'
              WHEN dm <= 20 THEN '10~20' WHEN dm <= 30 THEN '20~30' ELSE '30~' END AS DELAY_CATEGORY,
         count(*) AS rows
  FROM f GROUP BY ALL
)
SELECT AIRLINE_KOREAN, DELAY_CATEGORY, rows,
       rows / sum(rows) OVER (PARTITION BY AIRLINE_KOREAN) AS share
FROM b
"""


def airline_delay_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_delay_bands(read_table(spark, data_dir, "flight_records"))


# Relative rank error of the approximate median is 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def route_delays(flights: DataFrame) -> DataFrame:
    dm = C.delay_minutes("STD", "ETD")
    return (
        flights.select("BOARDING_KOR", "ARRIVED_KOR", "FLIGHT_DATE", dm.alias("_dm"))
        .groupBy("BOARDING_KOR", "ARRIVED_KOR", "FLIGHT_DATE")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_dm").alias("timed_rows"),
            F.avg("_dm").alias("mean_delay_minutes"),
            F.percentile_approx("_dm", 0.5, MEDIAN_ACCURACY).alias("median_delay_minutes"),
        )
    )


ROUTE_DELAY_COUNTS_SQL = """
SELECT BOARDING_KOR, ARRIVED_KOR, FLIGHT_DATE, count(*) AS rows, count(dm) AS timed_rows,
       avg(dm) AS mean_delay_minutes
FROM (
  SELECT BOARDING_KOR, ARRIVED_KOR, FLIGHT_DATE,
         CASE WHEN STD BETWEEN 0 AND 2359 AND STD % 100 <= 59 AND ETD BETWEEN 0 AND 2359 AND ETD % 100 <= 59
              THEN ((ETD - ETD % 100) // 100 * 60 + ETD % 100) - ((STD - STD % 100) // 100 * 60 + STD % 100)
         END AS dm
  FROM flight_records)
GROUP BY ALL
"""


def route_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delays(read_table(spark, data_dir, "flight_records"))
