"""Schedule and city code feeds (XML): page plans, items, landing, dimension.

* ``page_plan``: further pages implied by each first page.
* ``xml_items``: every item of every well-formed page as a map.
* ``domestic_schedule`` / ``international_schedule``: hub routes of each
  schedule date, landed as one headed CSV per date.
* ``airport_codes``: the city code dimension, replaced in full each refresh.

Pages that are not HTTP 200, not well-formed, or without a response/body
element are written to the quarantine for the retry queue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators.filters import endpoint_filter
from airlake.plans.quarantine import xml_problems
from airlake.sinks.files import land_csv, read_landed_csv
from airlake.sinks.versions import write_version
from airlake.sources import xml_pages as X
from airlake.sources.tables import read_table
from airlake.sources.xml_files import keep_pages, kept_items
from airlake.warehouse import warehouse_for

# Fields kept from each feed, in output order.
DOMESTIC_FIELDS = [
    "airlineKorean", "arrivalcity", "domesticArrivalTime", "domesticEddate",
    "domesticStartTime", "domesticStdate", "startcity",
]
INTERNATIONAL_FIELDS = [
    "airlineKorean", "airport", "city", "internationalStdatel", "internationalIoType",
    "internationalEddatel", "internationalTime", "internationalNum",
]
CITY_CODE_FIELDS = ["cityCode", "cityEng", "cityKor"]


def page_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_plan(read_table(spark, data_dir, "xml_pages"))


def xml_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.xml_items(read_table(spark, data_dir, "xml_pages"))


def schedule_items(pages: DataFrame, feed: str, fields: Sequence[str], ends: tuple[str, str]) -> DataFrame:
    """Items of a schedule feed's counted pages whose route touches a hub."""
    it = X.feed_items(pages.filter(F.col("feed") == feed), fields, keep=["sch_date"])
    return endpoint_filter(it, schemas.HUBS_SHORT, a=ends[0], b=ends[1])


def domestic_schedule(pages: DataFrame) -> DataFrame:
    return schedule_items(pages, "domestic", DOMESTIC_FIELDS, ("arrivalcity", "startcity"))


def international_schedule(pages: DataFrame) -> DataFrame:
    return schedule_items(pages, "international", INTERNATIONAL_FIELDS, ("airport", "city"))


def _schedule_job(spark: SparkSession, data_dir: str, feed: str, build, fields: Sequence[str]) -> DataFrame:
    """Plan further pages, land one CSV per date, quarantine unusable pages."""
    wh = warehouse_for(spark, data_dir)
    pages = read_table(spark, data_dir, "xml_pages")
    feed_pages = pages.filter(F.col("feed") == feed)
    X.page_plan(feed_pages).write.mode("overwrite").parquet(wh.reports(f"page_plan_{feed}"))
    xml_problems(feed_pages, "xml_pages").write.mode("overwrite").parquet(wh.quarantine(f"{feed}_pages"))
    path = wh.landing(f"{feed}_schedule")
    land_csv(build(pages), path, ["sch_date"])
    schema = schemas.struct_type(*[(f, schemas.S) for f in fields], ("sch_date", schemas.S))
    return read_landed_csv(spark, path, schema).select("sch_date", *fields)


def kept_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domestic schedule, built from the XML pages that were kept as files, as after a change of the fields to load."""
    folder = warehouse_for(spark, data_dir).landing("schedule_pages")
    pages = read_table(spark, data_dir, "xml_pages")
    keep_pages(pages.filter(F.col("feed").isin("domestic", "international")), folder, ["feed", "sch_date"])
    items = kept_items(spark, folder, DOMESTIC_FIELDS, ["feed", "sch_date"]).filter(F.col("feed") == "domestic").drop("feed")
    return endpoint_filter(items, schemas.HUBS_SHORT, a="arrivalcity", b="startcity")


def domestic_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schedule_job(spark, data_dir, "domestic", domestic_schedule, DOMESTIC_FIELDS)


def international_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schedule_job(spark, data_dir, "international", international_schedule, INTERNATIONAL_FIELDS)


def airport_codes(pages: DataFrame) -> DataFrame:
    """Every item of the counted city code pages, repeats kept."""
    return X.feed_items(pages.filter(F.col("feed") == "city_codes"), CITY_CODE_FIELDS)


def airport_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw CSV, write stage Parquet, replace the code table in full."""
    wh = warehouse_for(spark, data_dir)
    pages = read_table(spark, data_dir, "xml_pages")
    codes = airport_codes(pages).withColumn("feed", F.lit("city_codes"))
    landing = wh.landing("airport_codes")
    land_csv(codes, landing, ["feed"])
    landed = read_landed_csv(spark, landing, schemas.CITY_CODES)
    stage = wh.stage("airport_codes")
    landed.write.mode("overwrite").parquet(stage)
    return write_version(spark.read.schema(schemas.CITY_CODES).parquet(stage), wh.raw("airport_codes"))
