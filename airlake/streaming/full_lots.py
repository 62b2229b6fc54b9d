"""Continuous log of full parking lots, on top of the parking ingest stream.

Each batch puts its snapshots into the raw parking tables and then rewrites
the runs of the days that it touched: per lot and day, the unbroken stretches
of full and of other snapshots, in order. A late snapshot so corrects its own
day, and only that. Spells of any length are put together from the runs of
neighbouring days when the log is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake import schemas
from airlake.functions.parking import FULL, snapshot_wall_clock
from airlake.sinks.files import write_parquet_partitions
from airlake.sources.tables import table_or_empty
from airlake.streaming.common import start_available_now
from airlake.streaming.parking import parking_batch, read_parking_tables

LOT = ["airportKor", "parkingAirportCodeName"]
RUNS_SCHEMA = schemas.struct_type(
    *((c, schemas.S) for c in LOT), ("full", schemas.T.BooleanType()), ("first", schemas.TSN), ("last", schemas.TSN), ("snapshots", schemas.L), ("dt", schemas.S)
)


def unbroken_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows of equal ``full`` per key, in order of ``first``."""
    ordered = Window.partitionBy(*keys).orderBy("first")
    turned = F.coalesce((F.col("full") != F.lag("full").over(ordered)).cast("int"), F.lit(0))
    numbered = rows.withColumn("turned", turned).withColumn("run", F.sum("turned").over(ordered))
    return numbered.groupBy(*keys, "run", "full").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("snapshots").alias("snapshots")).drop("run")


def runs_of_days(snapshots: DataFrame) -> DataFrame:
    """Runs per lot and day (``dt``) from raw parking rows. Those without a label or a real time don't count."""
    taken = snapshot_wall_clock("datetm")
    rows = snapshots.filter(F.col("parkingCongestion").isNotNull() & taken.isNotNull()).select(
        *LOT, F.date_format(taken, "yyyy-MM-dd").alias("dt"), (F.col("parkingCongestion") == FULL).alias("full"), taken.alias("first"), taken.alias("last"), F.lit(1).alias("snapshots")
    )
    return unbroken_runs(rows, [*LOT, "dt"]).select(*RUNS_SCHEMA.names)


def full_spells(runs: DataFrame) -> DataFrame:
    """Every spell during which a lot was full: first and last full snapshot, their number, and when it was free again.

    ``free_at`` is null while no later snapshot shows the lot with room.
    """
    spells = unbroken_runs(runs, LOT)
    free_at = F.lead("first").over(Window.partitionBy(*LOT).orderBy("first"))
    return spells.withColumn("free_at", free_at).filter("full").select(*LOT, F.col("first").alias("full_from"), F.col("last").alias("last_full"), "free_at", "snapshots")


def start_full_lots_stream(
    spark: SparkSession, polls_dir: str, tables_root: str, quarantine_path: str, runs_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest landed polls and keep the runs at ``runs_path`` up to date."""

    def update_runs(days: list[str | None]) -> None:
        touched = read_parking_tables(spark, tables_root, [d for d in days if d is not None])
        write_parquet_partitions(runs_of_days(touched), runs_path, ["dt"])

    batch = parking_batch(tables_root, quarantine_path, update_runs)
    return start_available_now(spark, polls_dir, schemas.PARKING_POLLS, checkpoint, batch, max_files_per_trigger)


def read_full_lots(spark: SparkSession, runs_path: str) -> DataFrame:
    """The log of full spells so far."""
    return full_spells(table_or_empty(spark, runs_path, RUNS_SCHEMA))
