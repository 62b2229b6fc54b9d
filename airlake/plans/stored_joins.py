"""Flights and weather stored by station and time, for jobs that join them again and again.

Both tables of a join have the same keys and buckets, so Spark joins bucket to
bucket: rows are moved once, when they are stored, and not by each join. The keys
hold the time to half an hour or a minute, so a busy airport spreads over all buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import joins as J
from airlake.plans import analytics as A
from airlake.sinks.bucketed import write_bucketed
from airlake.sinks.files import writer_tasks
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for

SLOT_KEYS = ["S", "_bucket"]


def store(df: DataFrame, data_dir: str, table: str, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Store one side of a join; each input folder has tables of its own."""
    spark = df.sparkSession
    wh = warehouse_for(spark, data_dir)
    name = f"{table}_{wh.root.rsplit('-', 1)[-1]}"
    return write_bucketed(df, name, wh.stage(table), keys, buckets or writer_tasks(spark))


def store_by_slot(spark: SparkSession, data_dir: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Flights by station and half hour of departure, and weather by station and each half hour that looks back to it."""
    flights, stations, weather = (read_table(spark, data_dir, t) for t in ("flight_records", "station_airports", "weather_obs"))
    departures = J.with_slot(A.with_departure_minute(A.banded_delays(flights), stations), "_dep")
    seen = A.with_observed_minute(A.timed_weather(A.station_weather(weather, stations)))
    served = J.with_served_slots(seen, "_obs", A.LOOKBACK_MINUTES)
    return store(departures, data_dir, "flights_by_slot", SLOT_KEYS, buckets), store(served, data_dir, "weather_by_slot", SLOT_KEYS, buckets)


def stored_flight_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Flights with the weather of the half hour before departure, from the stored tables."""
    return A.flight_weather_columns(J.slot_join(flights, weather, ["S"], "_dep", "_obs", A.LOOKBACK_MINUTES))


def stored_flight_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_flight_weather(*store_by_slot(spark, data_dir))


def store_by_minute(spark: SparkSession, data_dir: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Flights by boarding city and scheduled minute, and weather by airport name and minute."""
    flights, weather, stations = (read_table(spark, data_dir, t) for t in ("flight_records", "weather_obs", "station_airports"))
    due, seen = J.flight_minute_keys(flights), J.weather_minute_keys(J.weather_with_station(weather, stations))
    return store(due, data_dir, "flights_by_minute", J.MINUTE_KEYS, buckets), store(seen, data_dir, "weather_by_minute", J.MINUTE_KEYS, buckets)


def stored_minute_join(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Flights with the weather at their scheduled minute, from the stored tables."""
    pairs = J.minute_key_join(flights, weather)
    return pairs.select("f.UFID", "f.target_airport", "f.BOARDING_KOR", "f.STD", "f.ETD", "w.S", "w.TM")


def stored_minute_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_minute_join(*store_by_minute(spark, data_dir))
