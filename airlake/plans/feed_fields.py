"""Which fields the flight, schedule and code feeds send, beside those that the loads keep.

A new, vanished or misspelled field shows here before a load loses its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.plans.schedules import CITY_CODE_FIELDS, DOMESTIC_FIELDS, INTERNATIONAL_FIELDS
from airlake.schemas import FLIGHT_FIELDS
from airlake.sources.json_pages import record_fields
from airlake.sources.tables import read_table
from airlake.sources.xml_pages import xml_items

LOADED = {"flights": FLIGHT_FIELDS, "domestic": DOMESTIC_FIELDS, "international": INTERNATIONAL_FIELDS, "city_codes": CITY_CODE_FIELDS}


def last_values(fields: Column) -> Column:
    """``field`` and ``filled`` of each different name in a record; the last value of a repeated name counts."""
    names, values = F.reverse(F.map_keys(fields)), F.reverse(F.map_values(fields))
    value = lambda name: F.get(values, (F.array_position(names, name) - 1).cast("int"))
    return F.transform(F.array_distinct(names), lambda name: F.struct(name.alias("field"), F.coalesce(value(name) != "", F.lit(False)).alias("filled")))


def feed_fields(flight_pages: DataFrame, xml_pages: DataFrame) -> DataFrame:
    """One row per feed and field that was sent or is loaded.

    ``records`` hold the field and ``filled`` ones have text in it, of all ``feed_records``.
    A record also counts under no name, so one pass gives its feed's total.
    """
    records = record_fields(flight_pages).select(F.lit("flights").alias("feed"), F.col("flight_date").alias("day"), "fields").unionAll(
        xml_items(xml_pages, keep=["sch_date"]).select("feed", "sch_date", "fields")
    )
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(False).alias("filled")))
    held = records.select("feed", "day", F.inline(F.concat(itself, F.coalesce(last_values(F.col("fields")), F.array()))))
    # By day first: text can't be compared while rows are counted by hash, so that waits until few rows are left.
    sent = held.groupBy("feed", "field", "day").agg(F.count("*").alias("records"), F.count_if("filled").alias("filled"))
    loaded = flight_pages.sparkSession.createDataFrame([(feed, f, True) for feed, fields in LOADED.items() for f in fields], "feed string, field string, loaded boolean")
    merged = sent.unionByName(loaded, allowMissingColumns=True).groupBy("feed", "field").agg(
        F.coalesce(F.max("loaded"), F.lit(False)).alias("loaded"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records", "filled")),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("feed"))
    return merged.withColumn("feed_records", F.coalesce(total, F.lit(0))).filter("field is not null").select(
        "feed", "field", "loaded", "records", "filled", "feed_records", "first_day", "last_day"
    )


def feed_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_fields(read_table(spark, data_dir, "flight_pages"), read_table(spark, data_dir, "xml_pages"))
