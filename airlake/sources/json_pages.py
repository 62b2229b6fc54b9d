"""Flight status API pages (JSON) as tables.

A page body is ``{"currentCount", "data": [...], "matchCount", "page",
"perPage", "totalCount"}``. ``from_json`` parses it on the executors with
the records kept as text; a body that does not parse lands in the
corrupt-record column instead of failing the job, which separates malformed
bodies, error envelopes without ``data`` and genuinely empty pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.schemas import FLIGHT_FIELDS
from airlake.operators.merge import first_per_key

CORRUPT = "_corrupt_record"
RECORD_DDL = ", ".join(f"{f}: STRING" for f in FLIGHT_FIELDS)
JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
# A record field whose value is a number outside quotes. Quotes inside JSON text
# are escaped, so this never matches within a value.
BARE_NUMBER = rf'"({"|".join(FLIGHT_FIELDS)})"(\s*:\s*)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}])'


def _parse_one(body: Column, value_type: str) -> Column:
    """``value``: the body's JSON values, which must be one of ``value_type``; null otherwise.

    The parser stops after the first value, so the body is put into an
    array: whatever follows the value then breaks the array.
    """
    ddl = f"value ARRAY<{value_type}>, {CORRUPT} STRING"
    p = F.from_json(F.concat(F.lit('{"value": ['), body, F.lit("]}")), ddl, JSON_OPTIONS)
    return F.when(p[CORRUPT].isNull() & (F.size(p["value"]) == 1), p["value"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``_page``, whose ``data`` holds each record's JSON text (null if the body has no such array)."""
    return pages.withColumn("_page", _parse_one(F.col("body"), "STRUCT<data: ARRAY<STRING>>")[0])


def is_json() -> Column:
    return _parse_one(F.col("body"), "STRING").isNotNull()


def has_data_array() -> Column:
    return F.col("_page.data").isNotNull()


def is_good_page() -> Column:
    """HTTP 200 with a JSON object holding a ``data`` array."""
    return (F.col("http_status") == 200) & has_data_array()


def page_records(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``data`` of every good page, fields as text.

    The requested day of the page is ``page_day`` (the record carries its own
    ``FLIGHT_DATE``). ``rec_index`` is the element's 0-based position. Numbers
    keep their spelling. An absent key or a JSON null gives null; other keys
    are dropped; an element that is no object gives nulls; empty pages give no
    rows. ``keep`` names further columns of the page.
    """
    spelled = pages.withColumn("body", F.regexp_replace("body", BARE_NUMBER, '"$1"$2"$3"'))
    good = parse_pages(spelled).filter(is_good_page())
    rec = good.select(
        "request_id", "batch_id", "region", F.col("flight_date").alias("page_day"), "page_no", *keep,
        F.posexplode("_page.data").alias("rec_index", "rec"),
    ).withColumn("rec", F.from_json("rec", f"STRUCT<{RECORD_DDL}>", JSON_OPTIONS))
    return rec.select(
        "request_id", "batch_id", "region", "page_day", "page_no", *keep,
        F.col("rec_index").cast("long").alias("rec_index"),
        *[F.col(f"rec.{f}").alias(f) for f in FLIGHT_FIELDS],
    )


def record_fields(pages: DataFrame) -> DataFrame:
    """``flight_date`` of the page and all ``fields`` of each record of every good page, by name.

    A repeated name stands in the map as often as in the record. An element that is no object has null ``fields``.
    """
    records = parse_pages(pages).filter(is_good_page()).select("flight_date", F.explode("_page.data").alias("record"))
    return records.select("flight_date", F.from_json("record", "MAP<STRING, STRING>", JSON_OPTIONS).alias("fields"))


JSON_RECORD_COLUMNS = [
    "request_id", "batch_id", "region", "flight_date", "page_no", "rec_index", *FLIGHT_FIELDS,
]


def json_records(pages: DataFrame) -> DataFrame:
    """Page records with the page's requested day named ``flight_date``.

    Renamed by position: ``flight_date`` and ``FLIGHT_DATE`` differ only in
    case, so later steps use :func:`page_records` instead.
    """
    return page_records(pages).toDF(*JSON_RECORD_COLUMNS)


def crawl_status(pages: DataFrame) -> DataFrame:
    """One row per crawl (batch_id): pages, records, fetch span and status.

    ``failed`` if any page is not good; else ``complete`` if pages 1..n each
    occur once, pages before n hold records and page n holds none; else
    ``incomplete``. A single aggregation with partial (map-side) combine.
    """
    p = parse_pages(pages).select(
        "batch_id", "region", "flight_date", "page_no", "fetched_at",
        is_good_page().alias("_good"),
        F.when(is_good_page(), F.size("_page.data")).alias("_n"),
    )
    agg = p.groupBy("batch_id").agg(
        F.min("region").alias("region"),
        F.min("flight_date").alias("flight_date"),
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.col("_good").cast("int")).alias("_all_good"),
        F.min("page_no").alias("_min_page"),
        F.max("page_no").alias("_max_page"),
        F.count_distinct("page_no").alias("_distinct_pages"),
        F.count_if(F.col("_n") == 0).alias("_empty_pages"),
        F.max_by("_n", "page_no").alias("_last_n"),
    )
    complete = (
        (F.col("_min_page") == 1)
        & (F.col("_max_page") == F.col("pages"))
        & (F.col("_distinct_pages") == F.col("pages"))
        & (F.col("_empty_pages") == 1)
        & (F.col("_last_n") == 0)
    )
    status = (
        F.when(F.col("_all_good") == 0, F.lit("failed"))
        .when(complete, F.lit("complete"))
        .otherwise(F.lit("incomplete"))
    )
    return agg.select(
        "batch_id", "region", "flight_date", "pages", "records",
        "first_fetched_at", "last_fetched_at", status.alias("status"),
    )


def chosen_crawls(status: DataFrame) -> DataFrame:
    """Per (region, flight_date), the complete crawl fetched last."""
    done = status.filter(F.col("status") == "complete")
    return first_per_key(
        done, ["region", "flight_date"],
        [F.col("last_fetched_at").desc(), F.col("batch_id").desc()],
    ).select("batch_id", "region", "flight_date")


def days_without_complete_crawl(status: DataFrame) -> DataFrame:
    """Region-days that have crawls but none complete, with their crawl statuses."""
    return (
        status.groupBy("region", "flight_date")
        .agg(
            F.max((F.col("status") == "complete").cast("int")).alias("_ok"),
            F.count(F.lit(1)).alias("crawls"),
            F.count_if(F.col("status") == "failed").alias("failed_crawls"),
            F.count_if(F.col("status") == "incomplete").alias("incomplete_crawls"),
        )
        .filter(F.col("_ok") == 0)
        .drop("_ok")
    )


def records_of_chosen_crawls(pages: DataFrame, status: DataFrame) -> DataFrame:
    """Records of the one complete crawl chosen per region and day."""
    chosen = chosen_crawls(status).select("batch_id")
    return page_records(pages).join(chosen, "batch_id", "left_semi")
