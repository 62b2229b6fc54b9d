"""Weather ingest: framed text pulls to landing CSV and the raw weather table.

* ``framed_text_records``: every data line of every pull, split into fields.
* ``weather_landing``: the latest pull per station and run hour, one row per
  well-formed line with the 27 fields as text, one CSV per run hour.
* ``raw_weather``: hub-station lines typed (integer station, 13 doubles
  unchanged), compacted to one Parquet partition per Korean day and
  appended to the raw table, a rerun replacing its day.
* ``weather_day_load``: one Korean day from its landed hourly files alone.
* ``weather_request_plan`` / ``weather_pull_gaps``: hourly requests per hub
  station over the pulled period, and those whose pull is missing or empty.

Lines with the wrong field count or a non-numeric value go to quarantine.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions.numbers import decimal_number
from airlake.functions.timezones import epoch_hour, to_kst
from airlake.sinks.files import land_csv, read_landed_csv, stage_run, write_parquet_partitions
from airlake.sources import text_pulls as TP
from airlake.sources.files import csv_folder_scan
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for

TEXT_FIELDS = list(schemas.WEATHER_TEXT_FIELDS)
MEASURES = list(schemas.WEATHER_MEASURES)
N_FIELDS = len(TEXT_FIELDS)


def framed_text_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.framed_text_records(read_table(spark, data_dir, "weather_pulls"))


def latest_pulls(pulls: DataFrame) -> DataFrame:
    """Per (S, run_at), the pull fetched last (ties: largest request_id, which no other pull has).

    Pulls are ranked without their bodies. The few that were fetched again are then left out.
    """
    order = Window.partitionBy("S", "run_at").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc())
    ranked = pulls.select("S", "run_at", "fetched_at", "request_id").withColumn("place", F.row_number().over(order))
    return pulls.join(ranked.filter("place > 1").select("request_id"), "request_id", "left_anti")


def pull_lines(pulls: DataFrame) -> DataFrame:
    """Data lines of the latest pulls with their field arrays."""
    return TP.framed_text_records(latest_pulls(pulls), keep=("request_id", "run_at"))


def weather_landing(pulls: DataFrame) -> DataFrame:
    """Lines of exactly 27 fields, as 27 text columns."""
    lines = pull_lines(pulls).filter(F.size("fields") == N_FIELDS)
    return lines.select("run_at", "line_no", *TP.fields_to_columns(F.col("fields")))


def malformed_lines(lines: DataFrame, typed: bool = True) -> DataFrame:
    """Lines with a wrong field count or, if they are to be ``typed``, hub-station lines with a non-numeric measure."""
    text = F.struct(*TP.fields_to_columns(F.col("fields")))
    hub = text["S"].try_cast("long").isin(*schemas.HUB_STATIONS)
    not_numeric = hub & F.exists(F.array(*[text[m] for m in MEASURES]), lambda x: decimal_number(x).isNull())
    reason = F.when(F.size("fields") != N_FIELDS, F.lit("field_count")).when(not_numeric & typed, F.lit("not_numeric"))
    return lines.select("request_id", "run_at", "line_no", "fields", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


LANDING_SCHEMA = schemas.struct_type(
    ("run_at", schemas.TS), ("line_no", schemas.L), *[(c, schemas.S) for c in TEXT_FIELDS]
)


def weather_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One UTF-8 CSV per run hour under the run's Korean yyyy/MM/dd/HH path."""
    wh = warehouse_for(spark, data_dir)
    pulls = read_table(spark, data_dir, "weather_pulls")
    kst = to_kst(F.col("run_at"))
    out = weather_landing(pulls).select(
        "*",
        F.date_format(kst, "yyyy").alias("yyyy"),
        F.date_format(kst, "MM").alias("MM"),
        F.date_format(kst, "dd").alias("dd"),
        F.date_format(kst, "HH").alias("HH"),
    )
    path = wh.landing("weather")
    land_csv(out, path, ["yyyy", "MM", "dd", "HH"])
    malformed_lines(pull_lines(pulls), typed=False).write.mode("overwrite").parquet(wh.quarantine("weather_landing"))
    return read_landed_csv(spark, path, LANDING_SCHEMA).select("run_at", "line_no", *TEXT_FIELDS)


def type_weather_text(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hub-station lines of 27 text fields as raw weather rows (values unchanged), after the ``keep`` columns.

    Lines with a measure that is not a decimal number are left out.
    """
    typed = text.select(*keep, F.col("S").try_cast("long").alias("S"), "TM", *[decimal_number(F.col(m)).alias(m) for m in MEASURES])
    return typed.filter(F.col("S").isin(*schemas.HUB_STATIONS)).dropna(subset=MEASURES)


def type_weather_lines(lines: DataFrame) -> DataFrame:
    """Well-formed hub-station lines as raw weather rows, with their request."""
    keep = ("request_id", "run_at", "fetched_at")
    well_formed = lines.filter(F.size("fields") == N_FIELDS)
    return type_weather_text(well_formed.select(*keep, *TP.fields_to_columns(F.col("fields"))), keep)


def raw_weather(pulls: DataFrame) -> DataFrame:
    lines = TP.framed_text_records(latest_pulls(pulls), keep=("request_id", "run_at", "fetched_at"), stations=schemas.HUB_STATIONS)
    return type_weather_lines(lines).select(*schemas.RAW_WEATHER.fieldNames())


def raw_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage this run's rows by Korean day, then put them into the raw table,
    which replaces only these days. Returns the rows of this run."""
    wh = warehouse_for(spark, data_dir)
    pulls = read_table(spark, data_dir, "weather_pulls")
    rows = raw_weather(pulls).withColumn("dt", F.substring("TM", 1, 8))
    staged = stage_run(rows, wh.stage("weather_infor"), ["dt"])
    write_parquet_partitions(staged, wh.raw("weather_infor"), ["dt"])
    malformed_lines(pull_lines(pulls)).write.mode("overwrite").parquet(wh.quarantine("weather_lines"))
    return staged.select(*schemas.RAW_WEATHER.fieldNames())


# ------------------------------------------------------- one day from landed files

def landed_hours(folder: str, day: _dt.date) -> str:
    """A path that matches the landed runs whose minutes reach into ``day``.

    A run asks for the 60 minutes up to five minutes before it, so a day's first and
    last minutes come from the runs from one o'clock on to that of the next day.
    """
    runs = [_dt.datetime.combine(day, _dt.time(1)) + _dt.timedelta(hours=h) for h in range(25)]
    return f"{folder}/{{{','.join(f'yyyy={r:%Y}/MM={r:%m}/dd={r:%d}/HH={r:%H}' for r in runs)}}}"


def landed_weather_day(spark: SparkSession, folder: str, day: _dt.date) -> DataFrame:
    """Raw weather rows of one Korean day from the landed hourly files; the files of other hours are not listed."""
    lines = csv_folder_scan(spark, landed_hours(folder, day), LANDING_SCHEMA)
    return type_weather_text(lines.filter(F.substring("TM", 1, 8) == f"{day:%Y%m%d}"))


def weather_day_load_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Merge a day's landed hourly files into the raw weather table, in place of that day, and return its rows.

    ``run_date`` is by default the latest day that any pull asks for.
    """
    wh, pulls = warehouse_for(spark, data_dir), read_table(spark, data_dir, "weather_pulls")
    weather_landing_job(spark, data_dir)
    text = run_date or pulls.agg(F.max(F.substring("tm", 1, 8))).first()[0]
    if text is None:
        return spark.createDataFrame([], schemas.RAW_WEATHER)
    rows = landed_weather_day(spark, wh.landing("weather"), _dt.datetime.strptime(text.replace("-", ""), "%Y%m%d").date())
    staged = stage_run(rows.withColumn("dt", F.substring("TM", 1, 8)), wh.stage("weather_day"), ["dt"])
    write_parquet_partitions(staged, wh.raw("weather_infor"), ["dt"])
    return staged.select(*schemas.RAW_WEATHER.fieldNames())


# ------------------------------------------------------------- request planning

def weather_request_plan(spark: SparkSession, stations: DataFrame, pulls: DataFrame) -> DataFrame:
    """Every whole UTC hour from the earliest to the latest run, per station.

    ``tm`` is the last Korean minute a run asks for (run + 9 h - 5 min) and
    ``first_tm`` the first (59 minutes earlier). Only the two bounds reach
    the driver; the hour rows are generated on the executors.
    """
    lo, hi = pulls.select(F.min(epoch_hour("run_at")), F.max(epoch_hour("run_at"))).first()
    if lo is None:
        return spark.createDataFrame([], "S bigint, run_at timestamp, tm string, first_tm string")
    hours = F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long"))
    plan = stations.select("S", F.explode(hours).alias("_h")).withColumn(
        "run_at", F.timestamp_seconds(F.col("_h") * 3600)
    )
    last = F.timestamp_add("MINUTE", F.lit(-5), to_kst(F.col("run_at")))
    first = F.timestamp_add("MINUTE", F.lit(-59), last)
    return plan.select(
        "S", "run_at",
        F.date_format(last, "yyyyMMddHHmm").alias("tm"),
        F.date_format(first, "yyyyMMddHHmm").alias("first_tm"),
    )


def weather_request_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_request_plan(
        spark, read_table(spark, data_dir, "station_airports"), read_table(spark, data_dir, "weather_pulls")
    )


def weather_pull_gaps(spark: SparkSession, stations: DataFrame, pulls: DataFrame) -> DataFrame:
    """Planned station hours without a pull holding at least one data line."""
    plan = weather_request_plan(spark, stations, pulls)
    have = pulls.filter(TP.has_data_lines(F.col("body"))).select("S", "run_at")
    return plan.join(have, ["S", "run_at"], "left_anti")


def weather_pull_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_pull_gaps(
        spark, read_table(spark, data_dir, "station_airports"), read_table(spark, data_dir, "weather_pulls")
    )


# ------------------------------------------ the same results stated in SQL

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_LINES_SQL = (
    "CASE WHEN len(string_split(" + _STRIP.format(x="body") + ", chr(10))) > 4 "
    "THEN string_split(" + _STRIP.format(x="body") + ", chr(10))"
    "[4:len(string_split(" + _STRIP.format(x="body") + ", chr(10))) - 1] "
    "ELSE CAST([] AS VARCHAR[]) END"
)
_FIELDS_SQL = (
    "list_filter(regexp_split_to_array(" + _STRIP.format(x="kept[i + 1]") + r", '\s+'), lambda s: s <> '')"
)

FRAMED_TEXT_RECORDS_SQL = f"""
SELECT request_id, i AS line_no, {_FIELDS_SQL} AS fields
FROM (SELECT request_id, {_LINES_SQL} AS kept FROM weather_pulls) k, range(0, len(kept)) r(i)
"""

_LATEST_LINES_SQL = f"""
SELECT request_id, run_at, fetched_at, i AS line_no, {_FIELDS_SQL} AS f
FROM (
  SELECT *, {_LINES_SQL} AS kept FROM (
    SELECT *, row_number() OVER (PARTITION BY S, run_at ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM weather_pulls) WHERE rn = 1
) k, range(0, len(kept)) r(i)
"""

WEATHER_LANDING_SQL = (
    "SELECT run_at, line_no, "
    + ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(TEXT_FIELDS))
    + f" FROM ({_LATEST_LINES_SQL}) WHERE len(f) = {N_FIELDS}"
)

_IDX = {c: i + 1 for i, c in enumerate(TEXT_FIELDS)}
RAW_WEATHER_SQL = (
    f"SELECT CAST(f[{_IDX['S']}] AS BIGINT) AS S, f[{_IDX['TM']}] AS TM, "
    + ", ".join(f"TRY_CAST(f[{_IDX[m]}] AS DOUBLE) AS {m}" for m in MEASURES)
    + f" FROM ({_LATEST_LINES_SQL}) WHERE len(f) = {N_FIELDS}"
    + f" AND TRY_CAST(f[{_IDX['S']}] AS BIGINT) IN (110, 113, 182)"
    + "".join(f" AND TRY_CAST(f[{_IDX[m]}] AS DOUBLE) IS NOT NULL" for m in MEASURES)
)

WEATHER_DAY_LOAD_SQL = RAW_WEATHER_SQL + f" AND f[{_IDX['TM']}][1:8] = (SELECT max(tm[1:8]) FROM weather_pulls)"

WEATHER_REQUEST_PLAN_SQL = """
WITH b AS (SELECT CAST(floor(min(epoch(run_at)) / 3600) AS BIGINT) AS lo,
                  CAST(floor(max(epoch(run_at)) / 3600) AS BIGINT) AS hi FROM weather_pulls),
h AS (SELECT to_timestamp(x * 3600) AS run_at FROM b, range(lo, hi + 1) r(x))
SELECT s.S, h.run_at,
       strftime(timezone('Asia/Seoul', h.run_at) - INTERVAL 5 MINUTE, '%Y%m%d%H%M') AS tm,
       strftime(timezone('Asia/Seoul', h.run_at) - INTERVAL 64 MINUTE, '%Y%m%d%H%M') AS first_tm
FROM station_airports s, h
"""

WEATHER_PULL_GAPS_SQL = f"""
SELECT p.* FROM ({WEATHER_REQUEST_PLAN_SQL}) p
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT S, run_at, {_LINES_SQL} AS kept FROM weather_pulls) w
  WHERE w.S = p.S AND w.run_at = p.run_at AND len(w.kept) > 0)
"""
