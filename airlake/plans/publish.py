"""All raw and analytics tables under the names that people query.

The names are views over the published files, so nothing is copied and a
later run switches each name to its new files at once. A table without any rows
or files yet is an empty view with its columns. A view never takes the place of
a table that somebody else made under its name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.plans.parking_ingest import AIRPORT_CODES, airport_table, raw_parking_job
from airlake.plans.refresh import analytics_daily_refresh_job
from airlake.sinks.versions import current_version
from airlake.sources.tables import table_path
from airlake.warehouse import warehouse_for

# Raw tables by name, and the landed tables that they show.
RAW_TABLES = {
    "flight_data": "flight_records",
    "weather_infor": "weather_obs",
    "weather_airport_conn": "station_airports",
    "airport_codes": "city_codes",
    "airport_coordinates": "airport_coords",
}
ANALYTICS_TABLES = ("flight_data", "up_30m_with_weather", "flight_map", "flight_weather", "airline_weather_corr", "airline_weather_regr")


def publish_view(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let ``name`` (database.table) show the columns of ``schema`` of the Parquet files at ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {nulls} WHERE false")


def published_tables_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Refresh and publish every table; one row per table with its columns and row count."""
    wh = warehouse_for(spark, data_dir)
    raw_parking_job(spark, data_dir)
    analytics_daily_refresh_job(spark, data_dir, run_date)
    tables = {f"raw_data.{name}": (table_path(data_dir, source), schemas.TABLES[source]) for name, source in RAW_TABLES.items()}
    tables |= {f"raw_data.parking_data_{code}": (airport_table(wh, code), schemas.PARKING_LOT) for code in AIRPORT_CODES}
    for name in ANALYTICS_TABLES:
        path = current_version(spark, wh.analytics(name))
        tables[f"analytics.{name}"] = path, spark.read.parquet(path).schema
    listed = None
    for name, (path, schema) in tables.items():
        publish_view(spark, name, path, schema)
        row = spark.table(name).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.array(*map(F.lit, schema.fieldNames())).alias("column_names"), "rows"
        )
        listed = row if listed is None else listed.unionAll(row)
    return listed
