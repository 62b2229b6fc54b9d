"""Merges that rewrite changed buckets only, and lists of changes between snapshots."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators.changes import apply_changes, table_changes
from airlake.operators.merge import upsert_new_wins
from airlake.plans import routes as R
from airlake.sinks.buckets import merge_into_buckets, read_buckets
from airlake.sources.tables import read_table

KEYS = ["k", "h"]
SCHEMA = "k string, h string, a string, b double"


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_changes_lead_from_one_snapshot_to_the_next(spark):
    older = spark.createDataFrame([("1", "x", "a", 1.0), ("2", "x", None, None), ("3", None, "c", float("nan")), ("4", "x", "d", 4.0), (None, None, "e", 5.0)], SCHEMA)
    newer = spark.createDataFrame([("1", "x", "a", 1.0), ("2", "x", None, 2.0), ("3", None, "c", float("nan")), ("5", "x", "f", 6.0), (None, None, None, 5.5)], SCHEMA)
    changes = table_changes(older, newer, KEYS)
    assert {(r.k, r.h): (r.change, r.changed_columns, r.a, r.b) for r in changes.collect()} == {
        ("2", "x"): ("changed", ["b"], None, 2.0), ("4", "x"): ("removed", [], None, None),
        ("5", "x"): ("added", [], "f", 6.0), (None, None): ("changed", ["a", "b"], None, 5.5),
    }
    assert str(sorted(map(str, apply_changes(older, changes, KEYS).collect()))) == str(sorted(map(str, newer.collect())))
    assert table_changes(older, older, KEYS).count() == 0
    assert table_changes(older.limit(0), newer, KEYS).count() == newer.count()


def test_merge_rewrites_changed_buckets_only(spark, tmp_path):
    table, bucket = str(tmp_path / "table"), F.coalesce(F.substring("k", 1, 1), F.lit("none"))
    merge = lambda new, old: upsert_new_wins(new, old, KEYS)
    first = spark.createDataFrame([("1a", "x", "a", 1.0), ("1b", "x", "b", None), ("2a", "x", "c", 2.0), ("/3", "x", "d", 3.0), (None, "x", "e", 4.0)], SCHEMA)
    assert merge_into_buckets(first, table, bucket, merge) == ["/", "1", "2", "none"]
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(table) for f in names}
    before = files()
    assert merge_into_buckets(first, table, bucket, merge) == [] and files() == before
    more = spark.createDataFrame([("1b", "x", None, 9.0), ("2a", "x", "c", 2.0)], SCHEMA)
    old = read_buckets(spark, table, first.schema)
    assert merge_into_buckets(more, table, bucket, merge) == ["1"]
    assert before < files() and old.count() == 5
    want = counted(first.filter("k is null or k != '1b'").unionAll(more.limit(1)))
    assert counted(read_buckets(spark, table, first.schema)) == want


def test_daily_map_touches_the_days_of_its_flights(spark, sf01, monkeypatch):
    folder = f"{sf01}-buckets"  # names the warehouse only
    monkeypatch.setattr(R, "read_table", lambda _, __, name: read_table(spark, sf01, name))
    got = R.flight_map_daily_job(spark, folder)
    flights = read_table(spark, sf01, "flight_records")
    dimensions = [read_table(spark, sf01, t) for t in ("city_codes", "airport_coords")]
    last, empty = F.lit(flights.agg(F.max("FLIGHT_DATE")).first()[0]), spark.createDataFrame([], schemas.FLIGHT_MAP)
    maps = [R.flight_map(flights.filter(c), *dimensions, empty) for c in (F.col("FLIGHT_DATE") == last, F.col("FLIGHT_DATE") < last)]
    assert counted(got) == counted(R.merge_maps(*maps))
    assert R.merge_flights_of_days(spark, folder, F.col("FLIGHT_DATE") == last) == []
    monkeypatch.setattr(R, "read_table", lambda _, __, name: read_table(spark, sf01, name).withColumn("ETD", F.lit(777)) if name == "flight_records" else read_table(spark, sf01, name))
    changed = R.merge_flights_of_days(spark, folder, F.col("FLIGHT_DATE") == last)
    days = {r[0] for r in flights.filter(F.col("FLIGHT_DATE") == last).select(F.substring("UFID", 1, 8)).distinct().collect()}
    assert set(changed) == days
