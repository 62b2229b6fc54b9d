"""Flight status ingest: API pages to landing CSV and to the raw flight table.

* ``json_records``: every record of every good page, fields as text.
* ``flight_crawl_status``: per crawl, pages, records and how it ended.
* ``hub_fanout``: every record filed under each hub it touches.
* ``flight_landing``: one complete crawl per region and day, records that
  touch a hub (short names), eleven text fields, one CSV per region and day.
* ``raw_flights``: the same records typed and filed once per hub, staged as
  Parquet by day and appended to the raw flight table (a rerun replaces
  its day).

Region-days without a complete crawl are written to a report, so they can
be crawled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions.clocks import coerce_clock, date_text
from airlake.operators.filters import endpoint_filter, hub_fanout
from airlake.sinks.files import land_csv, read_landed_csv, stage_run, write_parquet_partitions
from airlake.sources import json_pages as J
from airlake.sources.tables import read_table
from airlake.warehouse import Warehouse, warehouse_for

FIELDS = list(schemas.FLIGHT_FIELDS)
LANDING_SCHEMA = schemas.struct_type(*[(f, schemas.S) for f in FIELDS])


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells column names apart by case; ``spark`` stays as it is."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the page's ``flight_date`` and their own ``FLIGHT_DATE``, in a session that can write both."""
    return J.json_records(read_table(case_sensitive_session(spark), data_dir, "flight_pages"))


def flight_crawl_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.crawl_status(read_table(spark, data_dir, "flight_pages"))


def hub_fanout_records(records: DataFrame) -> DataFrame:
    """Records filed under each raw-layer hub they touch (exact text)."""
    out = hub_fanout(records, schemas.HUBS_RAW)
    return out.select("request_id", "rec_index", "BOARDING_KOR", "ARRIVED_KOR", "target_airport")


def hub_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_fanout_records(J.page_records(read_table(spark, data_dir, "flight_pages")))


def landing_records(pages: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Records of the chosen crawls that touch a hub, with region and day.

    ``status`` is the pages' crawl status, if it is at hand.
    """
    rec = J.records_of_chosen_crawls(pages, J.crawl_status(pages) if status is None else status)
    return endpoint_filter(rec, schemas.HUBS_SHORT)


def flight_landing(pages: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Eleven fields as text; an absent key or JSON null becomes ''."""
    rec = landing_records(pages, status)
    return rec.select("region", "page_day", *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in FIELDS])


def report_crawls(pages: DataFrame, wh: Warehouse, job: str) -> DataFrame:
    """Write each crawl's status and the days to crawl again; returns the status."""
    path = wh.reports(f"{job}_crawls")
    J.crawl_status(pages).write.mode("overwrite").parquet(path)
    status = pages.sparkSession.read.parquet(path)
    J.days_without_complete_crawl(status).write.mode("overwrite").parquet(wh.reports("flight_crawl_failures"))
    return status


def _day_path_columns(day_text: str) -> list:
    d = F.col(day_text)
    return [
        F.substring(d, 1, 4).alias("yyyy"),
        F.substring(d, 5, 2).alias("MM"),
        F.substring(d, 7, 2).alias("dd"),
    ]


def flight_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one headed CSV per region and day under yyyy/MM/dd; report bad days."""
    wh = warehouse_for(spark, data_dir)
    pages = read_table(spark, data_dir, "flight_pages")
    status = report_crawls(pages, wh, "flight_landing")
    out = flight_landing(pages, status).select("*", *_day_path_columns("page_day")).drop("page_day")
    path = wh.landing("flight_status")
    land_csv(out, path, ["yyyy", "MM", "dd", "region"])
    back = read_landed_csv(spark, path, LANDING_SCHEMA)
    return back.select(*[F.coalesce(F.col(f), F.lit("")).alias(f) for f in FIELDS])


def typed_fields() -> list[Column]:
    """The eleven text fields of a record with their types: empty text null, clocks coerced, date parsed."""
    typed = {"FLIGHT_DATE": date_text("FLIGHT_DATE"), "STD": coerce_clock("STD"), "ETD": coerce_clock("ETD")}
    order = [f for f in schemas.RAW_FLIGHTS.fieldNames() if f in FIELDS]
    return [typed.get(f, F.when(F.col(f) != "", F.col(f))).alias(f) for f in order]


def type_flight_records(rec: DataFrame) -> DataFrame:
    """Text records to raw flight rows."""
    return rec.select(
        *typed_fields(), F.lit(None).cast("double").alias("DELAY_TIME"), "target_airport",
        F.col("page_day").alias("request_day"), F.col("region").alias("request_region"),
    )


def raw_rows_of_landed(landed: DataFrame) -> DataFrame:
    """Landed records, with ``region`` and ``page_day``, as raw flight rows: one for each raw-layer hub they touch."""
    return type_flight_records(hub_fanout(landed, schemas.HUBS_RAW))


def raw_flight_rows(pages: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Chosen-crawl records touching a hub, once per raw-layer hub, typed.

    Keeps the requested day and feed region as ``request_day`` and
    ``request_region`` (the partition of the row).
    """
    return raw_rows_of_landed(landing_records(pages, status))


RAW_FLIGHT_COLUMNS = schemas.RAW_FLIGHTS.fieldNames()
STAGE_SCHEMA = schemas.struct_type(*[(f.name, f.dataType) for f in schemas.RAW_FLIGHTS.fields], ("request_day", schemas.S), ("request_region", schemas.S))


def raw_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage this run's rows, then put them into the raw flight table.

    The table is partitioned by day and region, and a run replaces only those
    it has a complete crawl for. Returns the rows of this run.
    """
    wh = warehouse_for(spark, data_dir)
    pages = read_table(spark, data_dir, "flight_pages")
    rows = raw_flight_rows(pages, report_crawls(pages, wh, "raw_flights"))
    staged = stage_run(rows, wh.stage("flight_data"), ["request_day", "request_region"])
    write_parquet_partitions(staged, wh.raw("flight_data"), ["request_day", "request_region"])
    return staged.select(*RAW_FLIGHT_COLUMNS)


# ------------------------------------------ the same results stated in SQL

_GOOD_PAGE_SQL = (
    "coalesce(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' "
    "AND json_type(body, '$.data') = 'ARRAY', false)"
)


def _json_field(f: str) -> str:
    return f"json_extract_string(body, '$.data[' || i || '].{f}') AS {f}"


JSON_RECORDS_SQL = f"""
SELECT request_id, batch_id, region, flight_date, page_no, i AS rec_index,
       {', '.join(_json_field(f) for f in FIELDS)}
FROM (SELECT * FROM flight_pages WHERE {_GOOD_PAGE_SQL}) p,
     range(0, CAST(json_array_length(body, '$.data') AS BIGINT)) r(i)
"""

HUB_FANOUT_SQL = f"""
SELECT request_id, rec_index, BOARDING_KOR, ARRIVED_KOR, h AS target_airport
FROM ({JSON_RECORDS_SQL}) rec, (VALUES ('인천'), ('서울/김포'), ('제주')) hubs(h)
WHERE BOARDING_KOR = h OR ARRIVED_KOR = h
"""

FLIGHT_CRAWL_STATUS_SQL = f"""
WITH q AS (
  SELECT *, {_GOOD_PAGE_SQL} AS good,
         CASE WHEN {_GOOD_PAGE_SQL} THEN json_array_length(body, '$.data') END AS n
  FROM flight_pages
)
SELECT batch_id, min(region) AS region, min(flight_date) AS flight_date, count(*) AS pages,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       CASE WHEN NOT bool_and(good) THEN 'failed'
            WHEN min(page_no) = 1 AND max(page_no) = count(*) AND count(DISTINCT page_no) = count(*)
                 AND count(*) FILTER (WHERE n = 0) = 1 AND arg_max(n, page_no) = 0 THEN 'complete'
            ELSE 'incomplete' END AS status
FROM q GROUP BY batch_id
"""

_CHOSEN_RECORDS_SQL = f"""
WITH status AS ({FLIGHT_CRAWL_STATUS_SQL}),
chosen AS (
  SELECT batch_id FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY region, flight_date
                                        ORDER BY last_fetched_at DESC, batch_id DESC) AS rn
    FROM status WHERE status = 'complete') WHERE rn = 1
),
rec AS ({JSON_RECORDS_SQL})
SELECT rec.* FROM rec JOIN chosen USING (batch_id)
WHERE BOARDING_KOR IN ('김포', '인천', '제주') OR ARRIVED_KOR IN ('김포', '인천', '제주')
"""

FLIGHT_LANDING_SQL = (
    "SELECT " + ", ".join(f"coalesce({f}, '') AS {f}" for f in FIELDS)
    + f" FROM ({_CHOSEN_RECORDS_SQL})"
)

RAW_FLIGHTS_SQL = f"""
SELECT nullif(AIRLINE_KOREAN, '') AS AIRLINE_KOREAN, nullif(AIRPORT, '') AS AIRPORT,
       nullif(ARRIVED_KOR, '') AS ARRIVED_KOR, nullif(BOARDING_KOR, '') AS BOARDING_KOR,
       CASE WHEN regexp_full_match(FLIGHT_DATE, '[0-9]{{8}}')
            THEN CAST(try_strptime(FLIGHT_DATE, '%Y%m%d') AS DATE) END AS FLIGHT_DATE,
       nullif(IO, '') AS IO, nullif(LINE, '') AS LINE, nullif(RMK_KOR, '') AS RMK_KOR,
       coalesce(CAST(trunc(TRY_CAST(STD AS DOUBLE)) AS BIGINT), 0) AS STD,
       coalesce(CAST(trunc(TRY_CAST(ETD AS DOUBLE)) AS BIGINT), 0) AS ETD,
       nullif(UFID, '') AS UFID, CAST(NULL AS DOUBLE) AS DELAY_TIME, h AS target_airport
FROM ({_CHOSEN_RECORDS_SQL}) rec, (VALUES ('인천'), ('서울/김포'), ('제주')) hubs(h)
WHERE BOARDING_KOR = h OR ARRIVED_KOR = h
"""
