"""Continuous hourly weather ingest: each station-minute of the hub stations once.

Every micro-batch splits and types the lines of its pulls (stations 110,
113, 182; values unchanged), keeps per (S, TM) the values of the earliest
fetched pull (ties: smallest request_id), drops station-minutes already
written by earlier batches and appends the rest, partitioned by Korean hour
(TM characters 1-10). The pulls arrive in fetch order, so the first batch
holding a station-minute holds its earliest pull.

``start_stateful_weather_stream`` does the same with Spark's state store: it
keeps the minutes that each station and hour has written, drops pulls that come
too late, and forgets an hour once no pull in time can hold it. It never reads the
table, so it suits a stream that runs on for months.

In the first form the duplicate lookup reads only the hour partitions the batch touches, so
its cost is bounded by the batch, not by the history. ``max_lateness``
optionally drops pulls fetched that long after their run (the others are
always kept).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airlake import schemas
from airlake.sources.text_pulls import framed_text_records
from airlake.plans.weather_ingest import type_weather_lines
from airlake.streaming.common import (
    EPOCH,
    null_safe_anti_join,
    read_or_none,
    start_available_now,
    write_epoch,
    written_before,
)

KEYS = ["S", "TM"]
COLUMNS = schemas.RAW_WEATHER.fieldNames()
TABLE_SCHEMA = schemas.struct_type(
    *[(f.name, f.dataType) for f in schemas.RAW_WEATHER.fields], ("kst_hour", schemas.S), (EPOCH, schemas.L)
)


def earliest_minutes(typed: DataFrame) -> DataFrame:
    """Per (S, TM), the values of the earliest fetched pull (ties: smallest request_id)."""
    payload = F.struct(*[c for c in COLUMNS if c not in KEYS])
    first = F.min_by(payload, F.struct("fetched_at", "request_id")).alias("_first")
    return typed.groupBy(*KEYS).agg(first).select(*KEYS, "_first.*")


def weather_batch(table: str, max_lateness_minutes: int | None = None):
    """The ``foreachBatch`` function of the weather stream."""

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        pulls = batch
        if max_lateness_minutes is not None:
            deadline = F.timestamp_add("MINUTE", F.lit(max_lateness_minutes), F.col("run_at"))
            pulls = pulls.filter(F.col("fetched_at") <= deadline)
        lines = framed_text_records(pulls, keep=("request_id", "run_at", "fetched_at"), stations=schemas.HUB_STATIONS)
        rows = earliest_minutes(type_weather_lines(lines)).withColumn("kst_hour", F.substring("TM", 1, 10))
        rows = rows.persist()
        try:
            hours = [r[0] for r in rows.select("kst_hour").distinct().collect()]
            if not hours:
                return
            seen = written_before(spark, table, TABLE_SCHEMA, "kst_hour", hours, epoch)
            fresh = rows if seen is None else null_safe_anti_join(rows, seen.select(*KEYS), KEYS)
            write_epoch(fresh.select(*COLUMNS, "kst_hour"), table, ["kst_hour"], epoch)
        finally:
            rows.unpersist()

    return run


def start_weather_stream(
    spark, pulls_dir: str, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, max_lateness_minutes: int | None = None,
) -> StreamingQuery:
    return start_available_now(
        spark, pulls_dir, schemas.WEATHER_PULLS, checkpoint,
        weather_batch(table, max_lateness_minutes), max_files_per_trigger,
    )


# Pulls up to this much older than the newest run are used.
PULL_DELAY = "3 hours"
# The latest a pull in time can still hold minutes of an hour that is over.
HOUR_KEPT_MS = 5 * 3_600_000
STATE = "minutes array<string>"


def new_minutes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one station and hour whose minute was not written before, from the earliest fetched pull.

    One batch holds an hour of minutes for every pull that names them.
    """
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches)).sort_values(["fetched_at", "request_id"], kind="stable").drop_duplicates("TM")
    seen = list(state.get[0]) if state.exists else []
    rows = rows[~rows["TM"].isin(seen)]
    state.update((seen + rows["TM"].tolist(),))
    hour_end = pd.Timestamp(f"{key[1]}00+0900").value // 1_000_000 + 3_600_000 if str(key[1]).isdigit() and len(key[1]) == 10 else 0
    state.setTimeoutTimestamp(max(hour_end, state.getCurrentWatermarkMs()) + HOUR_KEPT_MS)
    yield rows[[*COLUMNS, "kst_hour"]]


def start_stateful_weather_stream(spark: SparkSession, pulls_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each new station-minute once, partitioned by Korean hour; pulls over ``PULL_DELAY`` late are dropped."""
    reader = spark.readStream.schema(schemas.WEATHER_PULLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = framed_text_records(reader.parquet(pulls_dir).withWatermark("run_at", PULL_DELAY), keep=("request_id", "run_at", "fetched_at"), stations=schemas.HUB_STATIONS)
    rows = type_weather_lines(lines).withColumn("kst_hour", F.substring("TM", 1, 10))
    written = schemas.struct_type(*[(f.name, f.dataType) for f in schemas.RAW_WEATHER.fields], ("kst_hour", schemas.S))
    fresh = rows.groupBy("S", "kst_hour").applyInPandasWithState(new_minutes, written, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = fresh.writeStream.format("parquet").partitionBy("kst_hour").option("path", table).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_weather_table(spark, table: str) -> DataFrame:
    t = read_or_none(spark, table, TABLE_SCHEMA)
    return t.select(*COLUMNS) if t is not None else spark.createDataFrame([], schemas.RAW_WEATHER)
