"""From landed CSV files to the raw tables, without the responses.

``daily_raw_load`` lands and loads one run date: every feed's responses are
narrowed to those that can hold rows of the day, landed, and read back into
that day's part of the raw tables. ``landing_reload`` rebuilds all raw tables
from the files of the landing jobs and compares landed with loaded rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions.clocks import date_text, packed_date
from airlake.plans import flight_ingest as flights
from airlake.plans import parking_ingest as parking
from airlake.plans import weather_ingest as weather
from airlake.sinks.files import CSV_TEXT_OPTIONS, append_table, name_in_path, stage_run, write_parquet_partitions
from airlake.sources.files import csv_folder_scan, csv_scan, with_file_path
from airlake.sources.parking import LOT_COLUMNS, parking_lots
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for

S, L = schemas.S, schemas.L
FEEDS = ("flights", "weather", "parking")
FLIGHT_FILE = [(f, S) for f in flights.FIELDS]
WEATHER_FILE = [(f.name, f.dataType) for f in weather.LANDING_SCHEMA.fields]
PARKING_FILE = [("request_id", L), *[(f.name, f.dataType) for f in schemas.PARKING_LOT.fields]]


@dataclass(frozen=True)
class LandedFeeds:
    """Landed rows by feed. Flights have ``page_day`` and ``region``, parking ``airport_code`` and ``polled_at``."""

    flights: DataFrame
    weather: DataFrame
    parking: DataFrame

    def raw_flights(self) -> DataFrame:
        return flights.raw_rows_of_landed(self.flights)

    def raw_weather(self) -> DataFrame:
        return weather.type_weather_text(self.weather).withColumn("dt", F.substring("TM", 1, 8))

    def raw_parking(self) -> DataFrame:
        snapshots = parking.earliest_snapshots(self.parking)
        return parking.with_event_date(snapshots).select(*LOT_COLUMNS, "airport_code", "dt")


# ------------------------------------------------------------------ one run date

def latest_page_day(pages: DataFrame) -> str | None:
    """The latest requested day, as yyyyMMdd."""
    return pages.filter(date_text("flight_date").isNotNull()).agg(F.max("flight_date")).first()[0]


def pulls_with_day(pulls: DataFrame, day: str) -> DataFrame:
    """The latest pull of each station and hour, if it names ``day``; other bodies stay out of the shuffle."""
    body = F.when(F.contains("body", F.lit(day)), F.col("body"))
    return weather.latest_pulls(pulls.withColumn("body", body)).filter("body is not null")


def polls_with_day(polls: DataFrame, day: str) -> DataFrame:
    """Polls that can hold a snapshot of ``day``, with any signs between its digits, or digits spelled as references."""
    return polls.filter(F.col("body").rlike(r"[^0-9]*".join(day)) | F.contains("body", F.lit("&#")))


def land_day(spark: SparkSession, data_dir: str, day: str, folder: str) -> LandedFeeds:
    """Land the rows of ``day`` as headed CSV below ``folder``, in place of an earlier run's, and read them back."""
    pages = read_table(spark, data_dir, "flight_pages").filter(F.col("flight_date") == day)
    records = flights.flight_landing(pages).select(*flights.FIELDS, "page_day", "region")
    lines = weather.weather_landing(pulls_with_day(read_table(spark, data_dir, "weather_pulls"), day))
    lots = parking_lots(polls_with_day(read_table(spark, data_dir, "parking_polls"), day))
    lots = lots.select("request_id", *LOT_COLUMNS, F.unix_micros("polled_at").alias("polled_at"), "airport_code")

    def landed(rows: DataFrame, feed: str, columns: list) -> DataFrame:
        rows.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(f"{folder}/{feed}")
        return csv_scan(spark, f"{folder}/{feed}", schemas.struct_type(*columns))

    return LandedFeeds(
        landed(records, "flights", [*FLIGHT_FILE, ("page_day", S), ("region", S)]),
        landed(lines.filter(F.substring("TM", 1, 8) == day), "weather", WEATHER_FILE),
        landed(lots.filter(F.substring(F.col("datetm").cast("string"), 1, 8) == day), "parking", [*PARKING_FILE, ("polled_at", L), ("airport_code", S)]),
    )


def daily_raw_load_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Load one day (yyyyMMdd, by default the latest requested) into the raw tables; rows loaded per source.

    Only the day's partitions are replaced, those of flights region by region.
    A region without a complete crawl keeps what it has and reports 0 rows.
    """
    wh = warehouse_for(spark, data_dir)
    pages = read_table(spark, data_dir, "flight_pages")
    day = run_date or latest_page_day(pages)
    if day is None:
        return spark.createDataFrame([], "feed string, source string, run_date date, rows bigint")
    day_landing, day_stage = f"{wh.landing('daily')}/run_date={day}", f"{wh.stage('daily')}/run_date={day}"
    feeds = land_day(spark, data_dir, day, day_landing)

    region_day = ["request_day", "request_region"]
    flown = stage_run(feeds.raw_flights(), f"{day_stage}/flights", region_day)
    write_parquet_partitions(flown, wh.raw("flight_data"), region_day)
    observed = stage_run(feeds.raw_weather(), f"{day_stage}/weather", ["dt"])
    write_parquet_partitions(observed, wh.raw("weather_infor"), ["dt"])
    parked = stage_run(feeds.raw_parking(), f"{day_stage}/parking", ["airport_code", "dt"])
    parking.publish_by_airport(parked, wh)

    regions = pages.filter(F.col("flight_date") == day).select(F.lit("flights").alias("feed"), F.col("region").alias("source")).distinct()
    fixed = [("weather", str(s)) for s in schemas.HUB_STATIONS] + [("parking", c) for c in parking.AIRPORT_CODES]
    sources = regions.unionAll(spark.createDataFrame(fixed, "feed string, source string"))
    loaded = [flown.select(F.lit("flights"), "request_region"), observed.select(F.lit("weather"), F.col("S").cast("string")), parked.select(F.lit("parking"), "airport_code")]
    counts = loaded[0].unionAll(loaded[1]).unionAll(loaded[2]).toDF("feed", "source").groupBy("feed", "source").agg(F.count("*").alias("rows"))
    return sources.join(counts, ["feed", "source"], "left").select(
        "feed", "source", F.to_date(F.lit(day), "yyyyMMdd").alias("run_date"), F.coalesce("rows", F.lit(0)).alias("rows")
    )


# ------------------------------------------------------------------ everything that was landed

def read_landed(spark: SparkSession, data_dir: str) -> LandedFeeds:
    """All files of the three landing jobs, with declared types."""
    wh = warehouse_for(spark, data_dir)
    days = csv_scan(spark, wh.landing("flight_status"), schemas.struct_type(*FLIGHT_FILE, ("yyyy", S), ("MM", S), ("dd", S), ("region", S)))
    lines = csv_scan(spark, wh.landing("weather"), weather.LANDING_SCHEMA)
    polls = with_file_path(csv_folder_scan(spark, wh.landing("parking_polls"), parking.LANDING_SCHEMA))
    return LandedFeeds(
        days.select(*flights.FIELDS, F.concat("yyyy", "MM", "dd").alias("page_day"), "region"),
        lines.select(*weather.TEXT_FIELDS),
        polls.select("request_id", *LOT_COLUMNS, "airport_code", parking.poll_clock(name_in_path(F.col("file"), "poll")).alias("polled_at")),
    )


def reload_raw_tables(landed: LandedFeeds, folder: str) -> DataFrame:
    """Append all landed rows to new raw tables below ``folder``; landed and loaded rows per feed and day.

    Each file is read once, into a Parquet stage that counts and loads share.
    The tables in use stay as they are until readers move to the new ones.
    """
    spark = landed.flights.sparkSession

    def staged(rows: DataFrame, feed: str) -> DataFrame:
        rows.write.parquet(f"{folder}/stage/{feed}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/stage/{feed}")

    stage = LandedFeeds(*(staged(getattr(landed, feed), feed) for feed in FEEDS))
    raw = {"flights": stage.raw_flights(), "weather": stage.raw_weather(), "parking": stage.raw_parking()}
    raw_day: dict[str, Column] = {"flights": date_text("request_day"), "weather": packed_date("TM"), "parking": packed_date(F.col("datetm").cast("string"))}
    landed_day = raw_day | {"flights": date_text("page_day")}
    counts = []
    for feed in FEEDS:
        table = append_table(raw[feed], f"{folder}/raw_data/{feed}")
        counts.append(getattr(stage, feed).select(F.lit(feed).alias("feed"), landed_day[feed].alias("day"), F.lit(1).alias("landed"), F.lit(0).alias("raw")))
        counts.append(table.select(F.lit(feed).alias("feed"), raw_day[feed].alias("day"), F.lit(0).alias("landed"), F.lit(1).alias("raw")))
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionAll(more)
    return rows.groupBy("feed", "day").agg(F.sum("landed").alias("landed_rows"), F.sum("raw").alias("raw_rows"))


def landing_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three feeds, then rebuild the raw tables from the files alone."""
    flights.flight_landing_job(spark, data_dir)
    weather.weather_landing_job(spark, data_dir)
    parking.parking_landing_job(spark, data_dir)
    folder = f"{warehouse_for(spark, data_dir).path('reloads', uuid.uuid4().hex)}"
    return reload_raw_tables(read_landed(spark, data_dir), folder)
