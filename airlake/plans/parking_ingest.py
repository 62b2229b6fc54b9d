"""Parking ingest: polls to lot rows, landing CSV and one raw table per airport.

* ``parking_landing``: lot rows of every usable poll, one CSV per poll whose
  name tells airport, region and time; unusable polls go to quarantine.
* ``parking_hourly_load``: of each hour's landed files only the first, chosen by
  name before any file is opened.
* ``raw_parking``: each snapshot (airport, lot, snapshot time) once, the copy
  from the earliest poll, staged by Korean event date and appended per
  airport.
* ``parking_time_keys``: the date, hour, minute and 5-minute slot keys that
  name a snapshot's partitions.
* ``first_poll_per_hour``: the first poll of each airport, region and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import parking as P
from airlake.functions.clocks import packed_date
from airlake.functions.timezones import to_kst
from airlake.plans.quarantine import xml_problems
from airlake.sinks.files import land_small_csv, name_in_path, stage_run, write_parquet_partitions
from airlake.sinks.versions import write_version
from airlake.sources.files import landed_files, read_files
from airlake.sources.parking import LOT_COLUMNS, POLL_COLUMNS, parking_lots
from airlake.sources.tables import read_table
from airlake.warehouse import Warehouse, warehouse_for

AIRPORT_CODES = ("GMP", "CJU", "INT")
LANDING_COLUMNS = ["request_id", "airport_code", *LOT_COLUMNS]
SNAPSHOT_KEYS = ["airportKor", "parkingAirportCodeName", "datetm"]


def parking_landing(polls: DataFrame) -> DataFrame:
    return parking_lots(polls).select(*LANDING_COLUMNS)


LANDING_SCHEMA = schemas.struct_type(
    ("request_id", schemas.L), ("airport_code", schemas.S),
    *[(f.name, f.dataType) for f in schemas.PARKING_LOT.fields],
)


# Name of one landed poll: airport, region, Korean wall clock to the microsecond, request.
POLL_NAME = r"^([^_]*)_(.*)_([0-9]{20})_([0-9]+)$"


def poll_name() -> Column:
    clock = F.date_format(to_kst(F.col("polled_at")), "yyyyMMddHHmmssSSSSSS")
    return F.concat_ws("_", "airport_code", F.coalesce("region", F.lit("")), clock, "request_id")


def poll_clock(name: Column) -> Column:
    """The Korean poll time in a landed poll's name, as digits that order like the time."""
    return F.regexp_extract(name, POLL_NAME, 3)


def parking_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headed CSV per poll, named after it, in a folder per Korean hour.

    Bodies are parsed once, into a stage that the files are made from. Returns the
    staged rows, as the landing holds very many small files.
    """
    wh = warehouse_for(spark, data_dir)
    polls = read_table(spark, data_dir, "parking_polls")
    lots = parking_lots(polls, keep=[*POLL_COLUMNS, "region"])
    lots = write_version(lots.select(*LANDING_COLUMNS, poll_name().alias("poll")), wh.stage("parking_polls"))
    hour = F.substring(poll_clock(F.col("poll")), 1, 10)
    land_small_csv(lots.withColumn("hour", hour), wh.landing("parking_polls"), "hour", "poll")
    xml_problems(polls, "parking_polls").write.mode("overwrite").parquet(wh.quarantine("parking_polls"))
    return lots.select(*LANDING_COLUMNS)


def landed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``airport_code``, ``region``, ``kst_hour``, ``clock`` and ``request_id`` of every landed poll.

    The files are listed and not opened.
    """
    part = lambda group: F.regexp_extract("poll", POLL_NAME, group)
    return landed_files(spark, folder).withColumn("poll", name_in_path(F.col("file"), "poll")).select(
        "file", part(1).alias("airport_code"), part(2).alias("region"),
        F.to_timestamp_ntz(F.substring(part(3), 1, 10), F.lit("yyyyMMddHH")).alias("kst_hour"),
        part(3).alias("clock"), part(4).cast("long").alias("request_id"),
    )


def hours_without_file(files: DataFrame) -> DataFrame:
    """Hours between an airport region's first and last landed one that have no file."""
    keys = ["airport_code", "region"]
    span = files.groupBy(*keys).agg(F.sequence(F.min("kst_hour"), F.max("kst_hour"), F.expr("INTERVAL 1 HOUR")).alias("hours"))
    return span.select(*keys, F.explode("hours").alias("kst_hour")).join(files, [*keys, "kst_hour"], "left_anti")


def parking_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first landed file of each airport, region and Korean hour.

    Only the chosen files are opened. Their names, one per region and hour, pass
    through the caller.
    """
    keys = ["airport_code", "region", "kst_hour"]
    first = landed_polls(spark, folder).groupBy(*keys).agg(F.min_by("file", F.struct("clock", "request_id")).alias("file"))
    chosen = [r.file for r in first.select("file").collect()]
    rows = read_files(spark, chosen, LANDING_SCHEMA).withColumn("poll", name_in_path(F.col("file"), "poll"))
    hour = F.to_timestamp_ntz(F.substring(poll_clock(F.col("poll")), 1, 10), F.lit("yyyyMMddHH"))
    return rows.select(F.regexp_extract("poll", POLL_NAME, 2).alias("region"), hour.alias("kst_hour"), *LANDING_COLUMNS)


def parking_hourly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polls, then load one file an hour from the landing; hours without a file go to a report."""
    wh = warehouse_for(spark, data_dir)
    parking_landing_job(spark, data_dir)
    folder = wh.landing("parking_polls")
    hours_without_file(landed_polls(spark, folder)).write.mode("overwrite").parquet(wh.reports("parking_hours_without_file"))
    return write_version(parking_hourly_load(spark, folder), wh.raw("parking_hourly"))


def earliest_snapshots(lots: DataFrame) -> DataFrame:
    """One row per snapshot key: the copy from the earliest poll.

    Ties go to the smaller request_id; null key parts group together. An
    aggregation with map-side combine, so a snapshot repeated by many polls
    is reduced before the shuffle.
    """
    payload = F.struct(*[c for c in lots.columns if c not in SNAPSHOT_KEYS])
    first = F.min_by(payload, F.struct("polled_at", "request_id")).alias("_first")
    return lots.groupBy(*SNAPSHOT_KEYS).agg(first).select(*SNAPSHOT_KEYS, "_first.*")


def raw_parking(polls: DataFrame) -> DataFrame:
    return earliest_snapshots(parking_lots(polls)).select(*LOT_COLUMNS)


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``dt``, the day of each snapshot; null if its first eight digits are no date."""
    return df.withColumn("dt", F.date_format(packed_date(F.col("datetm").cast("string")), "yyyy-MM-dd"))


def airport_table(wh: Warehouse, code: str) -> str:
    return wh.raw(f"parking_data_{code.lower()}")


def publish_by_airport(staged: DataFrame, wh: Warehouse) -> None:
    """Put staged snapshots into each airport's raw table, in place of the same days."""
    for code in AIRPORT_CODES:
        rows = staged.filter(F.col("airport_code") == code).select(*LOT_COLUMNS, "dt")
        write_parquet_partitions(rows, airport_table(wh, code), ["dt"])


def raw_parking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage this run's rows by airport and Korean event date, then put them into
    each airport's table, which replaces only these dates. Returns the rows of this run."""
    wh = warehouse_for(spark, data_dir)
    snaps = earliest_snapshots(parking_lots(read_table(spark, data_dir, "parking_polls")))
    rows = with_event_date(snaps).select(*LOT_COLUMNS, "airport_code", "dt")
    staged = stage_run(rows, wh.stage("parking_data"), ["airport_code", "dt"])
    publish_by_airport(staged, wh)
    return staged.filter(F.col("airport_code").isin(*AIRPORT_CODES)).select(*LOT_COLUMNS)


def parking_time_keys(raw_rows: DataFrame) -> DataFrame:
    """Korean date, hour and minute keys and the 5-minute slot of each snapshot."""
    w = P.snapshot_wall_clock("datetm")
    slot = P.five_minute_slot(w)
    return raw_rows.select(
        "airportKor", "parkingAirportCodeName", "datetm",
        F.date_format(w, "yyyy/MM/dd").alias("kst_date"),
        F.date_format(w, "HH").alias("kst_hour"),
        F.date_format(w, "mm").alias("kst_minute"),
        slot.alias("slot_start"),
        F.timestamp_add("MINUTE", F.lit(5), slot).alias("slot_end"),
    )


def parking_time_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parking_time_keys(raw_parking(read_table(spark, data_dir, "parking_polls")))


def first_poll_per_hour(polls: DataFrame) -> DataFrame:
    """Per airport, region and Korean hour: the earliest poll and the poll count."""
    k = to_kst(F.col("polled_at"))
    kst_hour = F.try_make_timestamp_ntz(F.year(k), F.month(k), F.dayofmonth(k), F.hour(k), F.lit(0), F.lit(0))
    g = polls.select("airport_code", "region", kst_hour.alias("kst_hour"), "request_id", "polled_at")
    agg = g.groupBy("airport_code", "region", "kst_hour").agg(
        F.min_by(F.struct("request_id", "polled_at"), F.struct("polled_at", "request_id")).alias("_first"),
        F.count(F.lit(1)).alias("polls"),
    )
    return agg.select("airport_code", "region", "kst_hour", "_first.request_id", "_first.polled_at", "polls")


def first_poll_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_poll_per_hour(read_table(spark, data_dir, "parking_polls"))


FIRST_POLL_PER_HOUR_SQL = """
SELECT airport_code, region, kst_hour, request_id, polled_at, polls FROM (
  SELECT airport_code, region, date_trunc('hour', timezone('Asia/Seoul', polled_at)) AS kst_hour,
         request_id, polled_at,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY airport_code, region,
             date_trunc('hour', timezone('Asia/Seoul', polled_at))) AS polls
  FROM parking_polls
  WINDOW w AS (PARTITION BY airport_code, region, date_trunc('hour', timezone('Asia/Seoul', polled_at))
               ORDER BY polled_at, request_id)
) WHERE rn = 1
"""
