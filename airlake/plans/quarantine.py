"""Responses that ingest cannot use, with the first reason that applies.

Reasons, in order: ``http`` (status not 200), ``malformed`` (the body does
not parse), ``error_envelope`` (it parses but has no data array, or no
response/body element), ``empty`` (a weather pull with no data line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.sources import json_pages as J
from airlake.sources import xml_pages as X
from airlake.sources.tables import read_table
from airlake.sources.text_pulls import has_data_lines

QUARANTINE_COLUMNS = ["source", "request_id", "reason"]


def _tagged(df: DataFrame, source: str, reason) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "request_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def json_problems(pages: DataFrame, source: str = "flight_pages") -> DataFrame:
    p = J.parse_pages(pages)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http"))
        .when(J.has_data_array(), F.lit(None))
        .when(J.is_json(), F.lit("error_envelope"))
        .otherwise(F.lit("malformed"))
    )
    return _tagged(p, source, reason)


def xml_problems(pages: DataFrame, source: str) -> DataFrame:
    p = X.parse_xml(pages, fields=[], counts=True)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http"))
        .when(X.is_malformed(), F.lit("malformed"))
        .when(F.col("_xml.body").isNull(), F.lit("error_envelope"))
    )
    return _tagged(p, source, reason)


def weather_problems(pulls: DataFrame, source: str = "weather_pulls") -> DataFrame:
    reason = F.when(~has_data_lines(F.col("body")), F.lit("empty"))
    return _tagged(pulls, source, reason)


def bad_response_quarantine(
    flight_pages: DataFrame, xml_pages: DataFrame, weather_pulls: DataFrame, parking_polls: DataFrame
) -> DataFrame:
    return (
        json_problems(flight_pages)
        .unionByName(xml_problems(xml_pages, "xml_pages"))
        .unionByName(weather_problems(weather_pulls))
        .unionByName(xml_problems(parking_polls, "parking_polls"))
    )


def bad_response_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_response_quarantine(
        read_table(spark, data_dir, "flight_pages"),
        read_table(spark, data_dir, "xml_pages"),
        read_table(spark, data_dir, "weather_pulls"),
        read_table(spark, data_dir, "parking_polls"),
    )
