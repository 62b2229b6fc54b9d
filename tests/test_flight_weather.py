from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airlake.operators.joins import lookback_interval_join, lookback_order, lookback_tables
from airlake.plans import analytics as A
from airlake.sinks import files
from airlake.sinks.files import write_snapshot, write_snapshot_tables
from airlake.sinks.versions import complete_versions, write_version


def test_pairs_of_a_minute_lie_side_by_side(spark, tmp_path):
    """Flights arrive in any order; in the written files, those of one minute follow each other."""
    data_dir = str(tmp_path / "in")
    clocks = [100, 300, 500, 700] * 30
    tables = {
        "flight_records": (
            [("A", "GMP", dt.date(2024, 6, 1), 55, clock, f"20240601{i}") for i, clock in enumerate(clocks)],
            "AIRLINE_KOREAN string, AIRPORT string, FLIGHT_DATE date, STD long, ETD long, UFID string",
        ),
        "station_airports": ([(110, "김포공항", "GMP")], "S long, AIRPORT_NAME string, AIRPORT_CODE string"),
        "weather_obs": ([(110, f"20240601{clock:04d}", 200.0) for clock in set(clocks)], "S long, TM string, TA double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    A.publish_flight_weather(spark, data_dir, "2024-06-01")
    folder = A.warehouse_for(spark, data_dir).snapshots("flight_weather").removeprefix("file:")
    files = [pq.read_table(f)["TM"].to_pylist() for f in Path(folder).glob("snapshot_dt=2024-06-01/*.parquet")]
    assert sum(map(len, files)) == len(clocks)
    for minutes in files:
        changes = sum(a != b for a, b in zip(minutes, minutes[1:]))
        assert changes == max(len(set(minutes)) - 1, 0)


def test_a_table_takes_the_files_of_its_snapshot(spark, tmp_path):
    """Nothing is encoded again, and a later snapshot of the same day leaves the table as it is."""
    rows, path = spark.range(100).repartition(3), f"file:{tmp_path}/table"
    snap = write_snapshot(rows, f"file:{tmp_path}/snapshots", "2024-06-01")
    for _ in range(2):
        table = write_version(spark.read.parquet(snap), path, snap)
    folders = [Path(folder.removeprefix("file:")) for folder in (snap, *complete_versions(spark, path))]
    written, first, second = ({f.name: f.read_bytes() for f in folder.glob("*.parquet")} for folder in folders)
    assert written == first == second
    write_snapshot(spark.range(1), f"file:{tmp_path}/snapshots", "2024-06-01")
    assert sorted(r.id for r in table.collect()) == list(range(100))


@pytest.mark.parametrize("mounted", [True, False])
def test_tasks_write_the_pairs_that_the_join_gives(spark, tmp_path, monkeypatch, mounted):
    """Few rows and pairs at a time, so that left rows also meet what came in an earlier batch."""
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    left = spark.createDataFrame(
        [(None if i % 41 == 0 else i % 3, None if i % 37 == 0 else i * 7 % 200 - 60, None if i % 5 == 0 else f"f{i % 11}") for i in range(300)],
        "S long, dep long, name string",
    )
    right = spark.createDataFrame(
        [(None if i % 43 == 0 else i % 4, None if i % 31 == 0 else i * 11 % 210 - 90, None if i % 7 == 0 else float(i % 13)) for i in range(400)],
        "S long, obs long, value double",
    )
    joined = lookback_interval_join(left, right, ["S"], "dep", "obs", 30).select("l.name", "r.value")
    expected = Counter(map(tuple, joined.collect()))
    assert len(expected) > 100

    rows = lookback_order(left, right, "S", "dep", "obs", 30, tasks=2)
    pairs = lookback_tables([("name", "name"), ("value", "value")], ["name"], "S", 30, rows_at_once=16, pairs_at_once=20)
    if not mounted:
        monkeypatch.setattr(files, "mounted_folder", lambda spark, path: None)
    spark.conf.set(batch, "8")
    try:
        for _ in range(2):
            snap = write_snapshot_tables(rows, pairs, joined.schema, f"file:{tmp_path}/snapshots", "2024-06-01")
            assert Counter(map(tuple, spark.read.parquet(snap).collect())) == expected
    finally:
        spark.conf.set(batch, usual)
    assert Path(snap.removeprefix("file:"), "_SUCCESS").exists()


def test_a_snapshot_without_pairs_has_its_columns(spark, tmp_path):
    sides = [spark.createDataFrame([], f"S long, {time} long, {value} double") for time, value in (("dep", "x"), ("obs", "y"))]
    rows = lookback_order(*sides, "S", "dep", "obs", 30, tasks=2)
    pairs = lookback_tables([("x", "x"), ("y", "y")], ["x"], "S", 30)
    snap = write_snapshot_tables(rows, pairs, rows.select("x", "y").schema, f"file:{tmp_path}/snapshots", "2024-06-01")
    table = spark.read.parquet(snap)
    assert (table.columns, table.count()) == (["x", "y"], 0)
