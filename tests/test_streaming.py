"""Micro-batch functions of the streams: order, cross-batch dedupe and replay.

A batch replayed after a failure (same epoch id) must leave the output as if
it had run once.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from airlake import schemas
from airlake.plans import flight_ingest, parking_ingest
from airlake.plans.weather_ingest import type_weather_lines
from airlake.sources.tables import read_table
from airlake.sources.text_pulls import framed_text_records
from airlake.streaming.backfill import backfill_batch, read_backfill_output
from airlake.streaming.common import read_or_none, write_epoch
from airlake.streaming.full_lots import full_spells, read_full_lots, runs_of_days, start_full_lots_stream
from airlake.streaming.parking import parking_batch, read_parking_tables
from airlake.streaming.weather import earliest_minutes, read_weather_table, start_stateful_weather_stream, weather_batch


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _halves(df, ts):
    cut = df.select(F.percentile_approx(F.unix_micros(ts), 0.5)).first()[0]
    return df.filter(F.unix_micros(ts) <= cut), df.filter(F.unix_micros(ts) > cut)


def test_parking_batches_replay(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    polls = read_table(spark, sf001, "parking_polls")
    first, second = _halves(polls, F.col("polled_at"))
    run = parking_batch(f"{base}/raw", f"{base}/quarantine")
    run(first, 0)
    run(second, 1)
    run(second, 1)
    got = read_parking_tables(spark, f"{base}/raw")
    want = parking_ingest.raw_parking(polls)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_weather_batches_replay(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pulls = read_table(spark, sf001, "weather_pulls")
    first, second = _halves(pulls, F.col("fetched_at"))
    run = weather_batch(f"{base}/weather")
    run(first, 0)
    run(second, 1)
    run(second, 1)
    got = read_weather_table(spark, f"{base}/weather")
    lines = framed_text_records(pulls, keep=("request_id", "run_at", "fetched_at"))
    want = earliest_minutes(type_weather_lines(lines)).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_backfill_batches_replay(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = read_table(spark, sf001, "flight_pages")
    first, second = _halves(pages, F.col("fetched_at"))
    run = backfill_batch(f"{base}/store", f"{base}/out", f"{base}/progress")
    run(first, 0)
    run(second, 1)
    run(second, 1)
    got = read_backfill_output(spark, f"{base}/out")
    assert _rows(got) == _rows(flight_ingest.raw_flights_job(spark, sf001))


def test_weather_lateness_bound_drops_only_late_pulls(spark, sf01):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pulls = read_table(spark, sf01, "weather_pulls")
    first, second = _halves(pulls, F.col("fetched_at"))
    run = weather_batch(f"{base}/weather", max_lateness_minutes=120)
    run(first, 0)
    run(second, 1)
    got = read_weather_table(spark, f"{base}/weather")
    on_time = pulls.filter(F.col("fetched_at") <= F.timestamp_add("MINUTE", F.lit(120), F.col("run_at")))
    lines = framed_text_records(on_time, keep=("request_id", "run_at", "fetched_at"))
    want = earliest_minutes(type_weather_lines(lines)).select(*got.columns)
    assert _rows(got) == _rows(want)
    assert on_time.count() < pulls.count()


def test_a_batch_lists_only_the_partitions_it_touches(spark):
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    schema = "v long, day string, epoch long"
    for epoch, day in enumerate(["a", "b", None, "c:d", "e"]):
        write_epoch(spark.createDataFrame([(epoch, day)], "v long, day string"), table, ["day"], epoch)
    found = read_or_none(spark, table, schema, "day", [None, "c:d", "unknown"])
    assert len(found.inputFiles()) == 2
    assert sorted(r.v for r in found.collect()) == [2, 3]
    assert read_or_none(spark, table, schema, "day", ["unknown"]) is None


def test_full_lots_with_late_polls_and_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    polls = read_table(spark, sf001, "parking_polls")
    third = F.pmod("request_id", F.lit(3))  # each start finds polls from between those before
    for k in range(3):
        polls.filter(third == k).write.mode("append").parquet(f"{base}/polls")
        start_full_lots_stream(spark, f"{base}/polls", f"{base}/raw", f"{base}/quarantine", f"{base}/runs", f"{base}/checkpoint").awaitTermination()
    want = full_spells(runs_of_days(parking_ingest.raw_parking(polls)))
    assert _rows(read_full_lots(spark, f"{base}/runs")) == _rows(want) != []


def test_weather_state_forgets_old_hours(spark, sf01, tmp_path):
    """The state holds a few hours per station, however long the stream has run, and a restart adds nothing."""
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    pulls = read_table(spark, sf01, "weather_pulls").filter(F.col("S").isin(*schemas.HUB_STATIONS))
    kept = []
    days = sorted(r[0] for r in pulls.select(F.to_date("run_at")).distinct().collect())
    for day in [*days, None]:
        if day:
            pulls.filter(F.to_date("run_at") == day).write.mode("append").parquet(source)
        else:
            before = read_weather_table(spark, table).count()
        query = start_stateful_weather_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
        kept += [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    written = read_weather_table(spark, table)
    assert written.count() == before > 0
    # A day of hours at most, from the batch to the time when the hours before it are forgotten.
    assert len(days) > 2 and kept[-1] < written.select("S", F.substring("TM", 1, 10)).distinct().count() / 2
