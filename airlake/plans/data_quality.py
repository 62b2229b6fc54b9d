"""Daily quality of the raw flight, weather and parking tables.

Every column is searched for missing values, codes that stand for missing ones
and impossible values, and every table for repeated rows. Equal rows are counted
first, so each problem is a sum over different rows and a table is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.functions import clocks as C
from airlake.functions.parking import snapshot_wall_clock
from airlake.plans.parking_ingest import raw_parking
from airlake.sources.tables import read_table

# Values of weather measures that stand for missing ones.
WEATHER_CODES = (-999.0, -99.9)


def column_problems(rows: DataFrame, codes: dict[str, Column], invalid: dict[str, Column]) -> dict[tuple[str, str], Column]:
    """Conditions by column and problem; a null is missing and never invalid."""
    out = {}
    for field in rows.schema:
        c, is_float = F.col(field.name), isinstance(field.dataType, (T.DoubleType, T.FloatType))
        out[field.name, "null"] = c.isNull() | F.isnan(c) if is_float else c.isNull()
    out |= {(c, "code"): condition for c, condition in codes.items()}
    return out | {(c, "invalid"): F.col(c).isNotNull() & condition for c, condition in invalid.items()}


def table_problems(name: str, rows: DataFrame, day: Column, problems: dict[tuple[str, str], Column]) -> DataFrame:
    """One row per day, column and problem that occurs, with the rows affected and all rows of the day."""
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    sums = [F.sum(F.when(condition, F.col("_copies")).otherwise(0)).alias(str(k)) for k, condition in enumerate(problems.values())]
    days = counted.groupBy(day.alias("day")).agg(F.sum("_copies").alias("day_rows"), F.sum(F.col("_copies") - 1).alias("repeated"), *sums)
    found = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"), F.col(str(k)).alias("affected")) for k, (c, p) in enumerate(problems)]
    found.append(F.struct(F.lit("*").alias("column_name"), F.lit("repeated").alias("problem"), F.col("repeated").alias("affected")))
    listed = days.select("day", "day_rows", F.inline(F.filter(F.array(*found), lambda f: f["affected"] > 0)))
    return listed.select(F.lit(name).alias("table_name"), "day", "column_name", "problem", "affected", "day_rows")


def flight_problems(flights: DataFrame) -> DataFrame:
    texts = [f.name for f in flights.schema if isinstance(f.dataType, T.StringType)]
    codes = {c: F.col(c) == "nan" for c in texts} | {c: F.col(c) == 0 for c in ("STD", "ETD")}
    invalid = {c: ~C.valid_clock(F.col(c)) for c in ("STD", "ETD")} | {"UFID": C.packed_date("UFID").isNull()}
    return table_problems("flights", flights, F.col("FLIGHT_DATE"), column_problems(flights, codes, invalid))


def weather_problems(weather: DataFrame) -> DataFrame:
    codes = {m: F.col(m).isin(*WEATHER_CODES) for m in schemas.WEATHER_MEASURES}
    return table_problems("weather", weather, C.packed_date("TM"), column_problems(weather, codes, {"TM": C.packed_minute_ntz("TM").isNull()}))


def parking_problems(lots: DataFrame) -> DataFrame:
    invalid = {"datetm": snapshot_wall_clock("datetm").isNull()}
    return table_problems("parking", lots, C.packed_date(F.col("datetm").cast("string")), column_problems(lots, {}, invalid))


def raw_data_quality(flights: DataFrame, weather: DataFrame, lots: DataFrame) -> DataFrame:
    """Problems of all three tables; a table, day or column without any has no row."""
    return reduce(DataFrame.unionAll, [flight_problems(flights), weather_problems(weather), parking_problems(lots)])


def raw_data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, weather, polls = (read_table(spark, data_dir, t) for t in ("flight_records", "weather_obs", "parking_polls"))
    return raw_data_quality(flights, weather, raw_parking(polls))
