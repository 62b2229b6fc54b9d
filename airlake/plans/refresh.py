"""Daily analytics refresh: rebuild every analytics table in dependency order.

Order: the flight delay table and the delayed-departure report (raw tables
only), the route map (merged into its own history), then ``flight_weather``
once, which both statistics tables read. Returns one row per table with its
row count and the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.plans import analytics as A
from airlake.plans.routes import flight_map_job
from airlake.sources.tables import read_table


def latest_flight_date(spark: SparkSession, data_dir: str) -> str:
    d = read_table(spark, data_dir, "flight_records").select(F.max("FLIGHT_DATE")).first()[0]
    return d.isoformat() if d is not None else "1970-01-01"


def analytics_daily_refresh_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    run_date = run_date or latest_flight_date(spark, data_dir)
    tables: dict[str, DataFrame] = {}
    tables["flight_data"] = A.flight_delays_job(spark, data_dir)
    tables["up_30m_with_weather"] = A.delayed_30m_weather_job(spark, data_dir)
    tables["flight_map"] = flight_map_job(spark, data_dir, run_date)
    fw = A.publish_flight_weather(spark, data_dir, run_date)
    tables["flight_weather"] = fw
    tables["airline_weather_corr"] = A.airline_weather_corr_job(spark, data_dir, run_date, pairs=fw)
    tables["airline_weather_regr"] = A.airline_weather_regr_job(spark, data_dir, run_date, pairs=fw)
    out = None
    for name, df in tables.items():
        row = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(run_date).cast("date").alias("run_date")
        )
        out = row if out is None else out.unionByName(row)
    return out
