"""Route map: flights with the coordinates of both ends, merged into history.

Every flight row is looked up twice in the city code dimension (arrival and
boarding city) and each code in the coordinate dimension. Both dimensions are
small, fixed tables that Spark broadcasts, so the flight table is scanned once
and shuffled once, on the map key.

Naming follows the published map: ``origin_*`` holds the coordinates of the
arrival city and ``destination_*`` those of the boarding city.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions.clocks import route_etd
from airlake.operators.merge import upsert_new_wins
from airlake.sinks.buckets import merge_into_buckets, read_buckets
from airlake.sinks.files import write_snapshot
from airlake.sinks.versions import current_version, read_current, write_version
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for

MAP_KEYS = ["UFID", "target_airport"]
MAP_COLUMNS = schemas.FLIGHT_MAP.fieldNames()


def map_order() -> list[Column]:
    """Winner among candidates of one key: latest ETD, then smallest coordinates,
    nulls last; the remaining columns only make the choice deterministic."""
    return [
        F.col("ETD").desc_nulls_last(),
        F.col("origin_lat").asc_nulls_last(),
        F.col("origin_lon").asc_nulls_last(),
        F.col("destination_lat").asc_nulls_last(),
        F.col("destination_lon").asc_nulls_last(),
        F.col("ARRIVED_KOR").asc_nulls_last(),
        F.col("BOARDING_KOR").asc_nulls_last(),
        F.col("FLIGHT_DATE").asc_nulls_last(),
    ]


def route_candidates(flights: DataFrame, city_codes: DataFrame, coords: DataFrame) -> DataFrame:
    """Flight rows with both ends' codes and coordinates (left joins).

    Several matches multiply candidates; misses give nulls.
    """
    codes = city_codes.select("cityKor", "cityCode")
    xy = coords.select("iata_code", "latitude_deg", "longitude_deg")
    f = flights.select("UFID", "ARRIVED_KOR", "BOARDING_KOR", "FLIGHT_DATE", "target_airport", "ETD")
    arr = codes.select(F.col("cityKor").alias("_a_city"), F.col("cityCode").alias("_a_code"))
    dep = codes.select(F.col("cityKor").alias("_b_city"), F.col("cityCode").alias("_b_code"))
    f = f.join(arr, F.col("ARRIVED_KOR") == F.col("_a_city"), "left")
    f = f.join(dep, F.col("BOARDING_KOR") == F.col("_b_city"), "left")
    o = xy.select(
        F.col("iata_code").alias("_o"), F.col("latitude_deg").alias("origin_lat"),
        F.col("longitude_deg").alias("origin_lon"),
    )
    d = xy.select(
        F.col("iata_code").alias("_d"), F.col("latitude_deg").alias("destination_lat"),
        F.col("longitude_deg").alias("destination_lon"),
    )
    f = f.join(o, F.col("_a_code") == F.col("_o"), "left")
    f = f.join(d, F.col("_b_code") == F.col("_d"), "left")
    return f.select(
        "UFID", "ARRIVED_KOR", "BOARDING_KOR", "origin_lat", "origin_lon",
        "destination_lat", "destination_lon",
        route_etd("UFID", "ETD").alias("ETD"), "FLIGHT_DATE", "target_airport",
    )


def flight_map(
    flights: DataFrame, city_codes: DataFrame, coords: DataFrame, existing: DataFrame
) -> DataFrame:
    """One row per (UFID, target_airport): the best new candidate, else the
    existing map row."""
    cand = route_candidates(flights, city_codes, coords)
    return upsert_new_wins(cand, existing.select(*MAP_COLUMNS), MAP_KEYS, map_order()).select(*MAP_COLUMNS)


def merge_maps(new: DataFrame, existing: DataFrame) -> DataFrame:
    """New map rows replace existing ones with the same key; other keys survive."""
    return upsert_new_wins(
        new.select(*MAP_COLUMNS), existing.select(*MAP_COLUMNS), MAP_KEYS, map_order()
    ).select(*MAP_COLUMNS)


def flight_map_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Refresh the route map.

    Reads the existing map (empty on the first run), writes the merged map as
    a dated snapshot and then as the table's next version. Readers keep the old
    version until the new one is complete, also if a run stops in between.
    Running it again over the same inputs changes nothing.
    """
    wh = warehouse_for(spark, data_dir)
    table = wh.analytics("flight_map")
    existing = read_current(spark, table, schemas.FLIGHT_MAP)
    merged = flight_map(
        read_table(spark, data_dir, "flight_records"),
        read_table(spark, data_dir, "city_codes"),
        read_table(spark, data_dir, "airport_coords"),
        existing,
    )
    snap = write_snapshot(merged, wh.snapshots("flight_map"), run_date or _dt.date.today().isoformat())
    return write_version(spark.read.schema(schemas.FLIGHT_MAP).parquet(snap), table, snap)


def flight_id_bucket() -> Column:
    """The day that a flight's id begins with; other ids are spread by their hash."""
    day = F.substring("UFID", 1, 8)
    return F.when(day.rlike("^[0-9]{8}$"), day).otherwise(F.concat(F.lit("other-"), F.pmod(F.xxhash64("UFID"), F.lit(64))))


def merge_flights_of_days(spark: SparkSession, data_dir: str, days: Column) -> list[str]:
    """Merge the flights that ``days`` selects into the bucketed map; the buckets that changed."""
    flights = read_table(spark, data_dir, "flight_records").filter(days)
    dimensions = [read_table(spark, data_dir, name) for name in ("city_codes", "airport_coords")]
    new = flight_map(flights, *dimensions, spark.createDataFrame([], schemas.FLIGHT_MAP))
    return merge_into_buckets(new, daily_map_path(spark, data_dir), flight_id_bucket(), merge_maps)


def daily_map_path(spark: SparkSession, data_dir: str) -> str:
    return warehouse_for(spark, data_dir).analytics("flight_map_by_day")


def flight_map_daily_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """The route map after the flights of one day were merged into it; other days' files stay as they are.

    ``run_date`` is by default the latest day with flights. An empty map first
    gets the flights of all days before.
    """
    last = run_date or read_table(spark, data_dir, "flight_records").agg(F.max("FLIGHT_DATE").cast("string")).first()[0]
    path = daily_map_path(spark, data_dir)
    if current_version(spark, f"{path}/index") is None:
        merge_flights_of_days(spark, data_dir, F.col("FLIGHT_DATE") < F.lit(last).cast("date"))
    merge_flights_of_days(spark, data_dir, F.col("FLIGHT_DATE") == F.lit(last).cast("date"))
    return read_buckets(spark, path, schemas.FLIGHT_MAP)


# ------------------------------------------------------------- unmatched cities

def unmatched_cities(flights: DataFrame, city_codes: DataFrame, coords: DataFrame) -> DataFrame:
    """City names the route map cannot place, with how many flight rows use them.

    ``no_code``: no city code has this exact Korean name. ``no_coordinates``:
    none of its codes has a coordinate row with both latitude and longitude.
    A row naming the city at both ends counts once.
    """
    cities = flights.select(
        F.explode(F.array_distinct(F.array("ARRIVED_KOR", "BOARDING_KOR"))).alias("city")
    ).filter(F.col("city").isNotNull())
    usage = cities.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))

    placed = coords.select(
        F.col("iata_code").alias("_code"),
        (F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull()).cast("int").alias("_ok"),
    )
    status = (
        city_codes.select(F.col("cityKor").alias("city"), F.col("cityCode").alias("_code"))
        .join(placed, "_code", "left")
        .groupBy("city")
        .agg(F.max(F.coalesce(F.col("_ok"), F.lit(0))).alias("_placed"))
    )
    out = usage.join(status, "city", "left").select(
        "city",
        F.when(F.col("_placed").isNull(), F.lit("no_code"))
        .when(F.col("_placed") == 0, F.lit("no_coordinates"))
        .alias("problem"),
        "rows",
    )
    return out.filter(F.col("problem").isNotNull())


UNMATCHED_CITIES_SQL = """
WITH used AS (
  SELECT city, count(*) AS rows FROM (
    SELECT ARRIVED_KOR AS city FROM flight_records WHERE ARRIVED_KOR IS NOT NULL
    UNION ALL
    SELECT BOARDING_KOR FROM flight_records
    WHERE BOARDING_KOR IS NOT NULL AND (ARRIVED_KOR IS NULL OR BOARDING_KOR <> ARRIVED_KOR)
  ) GROUP BY city
),
status AS (
  SELECT c.cityKor AS city,
         max(CASE WHEN a.latitude_deg IS NOT NULL AND a.longitude_deg IS NOT NULL THEN 1 ELSE 0 END) AS placed
  FROM city_codes c LEFT JOIN airport_coords a ON a.iata_code = c.cityCode
  WHERE c.cityKor IS NOT NULL
  GROUP BY c.cityKor
)
SELECT u.city, CASE WHEN s.placed IS NULL THEN 'no_code' ELSE 'no_coordinates' END AS problem, u.rows
FROM used u LEFT JOIN status s ON s.city = u.city
WHERE s.placed IS NULL OR s.placed = 0
"""


def unmatched_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_cities(
        read_table(spark, data_dir, "flight_records"),
        read_table(spark, data_dir, "city_codes"),
        read_table(spark, data_dir, "airport_coords"),
    )


FLIGHT_MAP_CANDIDATES_SQL = """
SELECT f.UFID, f.ARRIVED_KOR, f.BOARDING_KOR,
       o.latitude_deg AS origin_lat, o.longitude_deg AS origin_lon,
       d.latitude_deg AS destination_lat, d.longitude_deg AS destination_lon,
       CASE WHEN f.ETD BETWEEN 0 AND 2359 AND f.ETD % 100 <= 59
                 AND regexp_full_match(substr(f.UFID, 1, 8), '[0-9]{8}')
            THEN try_strptime(substr(f.UFID, 1, 8) || lpad(CAST(f.ETD AS VARCHAR), 4, '0'), '%Y%m%d%H%M')
                 AT TIME ZONE 'UTC' END AS ETD,
       f.FLIGHT_DATE, f.target_airport
FROM flight_records f
LEFT JOIN city_codes a ON f.ARRIVED_KOR = a.cityKor
LEFT JOIN city_codes b ON f.BOARDING_KOR = b.cityKor
LEFT JOIN airport_coords o ON a.cityCode = o.iata_code
LEFT JOIN airport_coords d ON b.cityCode = d.iata_code
"""


def map_of_flights_sql(where: str = "") -> str:
    """SQL of the map of the flight rows that ``where`` keeps, without any history."""
    candidates = FLIGHT_MAP_CANDIDATES_SQL.replace("FROM flight_records f", f"FROM (SELECT * FROM flight_records {where}) f")
    return f"""
SELECT UFID, ARRIVED_KOR, BOARDING_KOR, origin_lat, origin_lon, destination_lat, destination_lon,
       ETD, FLIGHT_DATE, target_airport
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY UFID, target_airport
    ORDER BY ETD DESC NULLS LAST, origin_lat ASC NULLS LAST, origin_lon ASC NULLS LAST,
             destination_lat ASC NULLS LAST, destination_lon ASC NULLS LAST,
             ARRIVED_KOR ASC NULLS LAST, BOARDING_KOR ASC NULLS LAST, FLIGHT_DATE ASC NULLS LAST) AS rn
  FROM ({candidates})
) WHERE rn = 1
"""


FLIGHT_MAP_SQL = map_of_flights_sql()

# The latest day's flights replace those of earlier days with the same key.
FLIGHT_MAP_DAILY_SQL = f"""
WITH latest AS ({map_of_flights_sql("WHERE FLIGHT_DATE = (SELECT max(FLIGHT_DATE) FROM flight_records)")}),
earlier AS ({map_of_flights_sql("WHERE FLIGHT_DATE < (SELECT max(FLIGHT_DATE) FROM flight_records)")})
SELECT * FROM latest
UNION ALL
SELECT * FROM earlier e
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.UFID = e.UFID AND l.target_airport = e.target_airport)
"""
