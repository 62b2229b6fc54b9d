"""Round trips through the landing and stage writers and the file scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.plans import parking_ingest, routes
from airlake.sinks.files import land_csv, read_landed_csv, write_parquet_partitions, write_snapshot, writer_tasks
from airlake.sinks.versions import complete_versions, current_version, read_current, spare_versions, write_version
from airlake.sources import files as sources
from airlake.sources.files import csv_folder_scan, csv_scan, file_pattern_rows, first_file_rows, with_file_name
from airlake.sources.tables import read_table, table_or_empty
from airlake.warehouse import warehouse_for

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("day", "a", "b")])


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def norm(v):
    """Landing writes missing text as an empty field."""
    return "" if v is None else v


def test_landing_csv_round_trip_keeps_text(spark):
    rows = [("d1", "  padded  ", "line\nbreak"), ("d1", "", None), ("d2", 'quote "x"', "김포"), ("d2", "a,b", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = f"{_scratch()}/landing"
    land_csv(df, out, ["day"])
    for day in ("d1", "d2"):
        files = [f for f in os.listdir(f"{out}/day={day}") if f.endswith(".csv")]
        assert len(files) == 1
    back = read_landed_csv(spark, out, T.StructType(SCHEMA.fields[1:] + SCHEMA.fields[:1]))
    got = sorted((r.day, norm(r.a), norm(r.b)) for r in back.collect())
    assert got == sorted((d, norm(a), norm(b)) for d, a, b in rows)


def test_rerun_replaces_only_its_partition(spark):
    out = f"{_scratch()}/stage"
    df = spark.createDataFrame([("d1", "x", "1"), ("d2", "y", "2")], SCHEMA)
    write_parquet_partitions(df, out, ["day"], one_file_per_partition=True)
    write_parquet_partitions(spark.createDataFrame([("d1", "z", "3")], SCHEMA), out, ["day"])
    got = sorted((r.day, r.a) for r in spark.read.schema(SCHEMA).parquet(out).collect())
    assert got == [("d1", "z"), ("d2", "y")]


def test_bom_csv_and_folder_scan(spark):
    base = _scratch()
    os.makedirs(f"{base}/in/2024/06/01")
    with open(f"{base}/in/2024/06/01/a.csv", "w", encoding="utf-8-sig") as fh:
        fh.write("day,a,b\nd1,x,1\n")
    with open(f"{base}/in/2024/06/01/skip.txt", "w", encoding="utf-8") as fh:
        fh.write("day,a,b\nd9,q,9\n")
    one = csv_scan(spark, f"{base}/in/2024/06/01/a.csv", SCHEMA).collect()
    assert [tuple(r) for r in one] == [("d1", "x", "1")]
    folder = csv_folder_scan(spark, f"{base}/in", SCHEMA).collect()
    assert [tuple(r) for r in folder] == [("d1", "x", "1")]


def test_first_file_per_airport_hour(spark):
    base = _scratch()
    names = ["GMP_parking_data_2024060101" + m + ".csv" for m in ("05", "00", "10")]
    names += ["CJU_parking_data_202406010105.csv", "notes.csv"]
    for i, n in enumerate(names):
        with open(f"{base}/{n}", "w", encoding="utf-8") as fh:
            fh.write(f"day,a,b\nd,{n},{i}\n")
    rows = with_file_name(csv_folder_scan(spark, base, SCHEMA))
    regex = r"^([A-Z]{3})_parking_data_([0-9]{10})([0-9]{2})\.csv$"
    matched = file_pattern_rows(rows, regex, {"airport": 1, "hour": 2})
    first = first_file_rows(matched, ["airport", "hour"])
    assert sorted(r.a for r in first.collect()) == [
        "CJU_parking_data_202406010105.csv", "GMP_parking_data_202406010100.csv"]


def test_table_or_empty_and_snapshot(spark):
    base = _scratch()
    empty = table_or_empty(spark, f"{base}/missing", SCHEMA)
    assert empty.count() == 0 and empty.schema == SCHEMA
    snap = write_snapshot(spark.createDataFrame([("d", "a", "b")], SCHEMA), f"{base}/snap", "2024-06-30")
    assert snap.endswith("snapshot_dt=2024-06-30")
    assert table_or_empty(spark, snap, SCHEMA).select(F.count("*")).first()[0] == 1


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_current(spark, table, SCHEMA).count() == 0 and current_version(spark, table) is None
    old = write_version(spark.createDataFrame([("d", "a", "b")], SCHEMA), table)
    broken = old.withColumn("a", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_version(broken, table)
    assert read_current(spark, table, SCHEMA).collect() == [("d", "a", "b")]
    twice = write_version(read_current(spark, table, SCHEMA).unionAll(old), table)  # a table made from itself
    assert twice.count() == read_current(spark, table, SCHEMA).count() == 2 and old.count() == 1
    assert [v[-1] for v in complete_versions(spark, table)] == ["1", "3"]
    assert spare_versions(spark, table, 1) == complete_versions(spark, table)[:1] and not spare_versions(spark, table)


def test_route_map_survives_a_run_that_stops_before_the_table_is_replaced(spark, sf001, monkeypatch):
    folder = f"{sf001}-stopped"  # names the warehouse only
    monkeypatch.setattr(routes, "read_table", lambda _, __, name: read_table(spark, sf001, name))
    before = routes.flight_map_job(spark, folder, "2024-06-01").count()
    monkeypatch.setattr(routes, "read_table", lambda _, __, name: read_table(spark, sf001, name).limit(0))
    with monkeypatch.context() as stopped:
        stopped.setattr(routes, "write_version", lambda *_: None)
        routes.flight_map_job(spark, folder, "2024-06-01")
    keys = read_table(spark, sf001, "flight_records").select("UFID", "target_airport").distinct().count()
    assert routes.flight_map_job(spark, folder, "2024-06-01").count() == before == keys > 0


def test_one_landed_file_per_usable_poll(spark, sf001):
    parking_ingest.parking_landing_job(spark, sf001)
    landed = spark.read.text(warehouse_for(spark, sf001).landing("parking_polls"), recursiveFileLookup=True).inputFiles()
    polls = parking_ingest.parking_lots(read_table(spark, sf001, "parking_polls"))
    assert len(landed) == polls.select("request_id").distinct().count() > 0


def test_tasks_list_landed_files(spark, tmp_path, monkeypatch):
    """The same files as Spark's own listing, which takes a task for every 32 of them."""
    for name in ["top.csv", ".hidden.csv", "_passing.csv", "_passing/a.csv", "hour=1/note.txt", "_hour=2/더+%2F.csv"] + [f"hour=1/{i}.csv" for i in range(600)]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    listed = sources.landed_files(spark, f"file:{tmp_path}")
    assert listed.rdd.getNumPartitions() <= writer_tasks(spark)
    monkeypatch.setattr(sources, "mounted_folder", lambda *_: None)
    rows = sorted(listed.collect())
    assert len(rows) == 602 and rows == sorted(sources.landed_files(spark, f"file:{tmp_path}").collect())
