"""Joins over stored buckets: same rows as SQL over the tables, and no exchange in the plan."""

from __future__ import annotations

import pytest

from airlake.plans import analytics as A
from airlake.plans import stored_joins as S
from airlake.sinks.bucketed import write_bucketed
from tests.oracle import assert_same_rows, duck


@pytest.fixture
def without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("store, join, sql", [
    (S.store_by_slot, S.stored_flight_weather, A.FLIGHT_WEATHER_SQL),
    (S.store_by_minute, S.stored_minute_join, A.SCHEDULED_MINUTE_JOIN_SQL),
])
def test_stored_joins_move_no_rows(spark, odd, without_broadcast, store, join, sql):
    store(spark, odd)
    out = join(*store(spark, odd))  # the second write replaces the first
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert assert_same_rows(out, duck(odd), sql) > 0


def test_replacing_a_bucketed_table(spark, tmp_path):
    rows = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k int")
    folder = f"{tmp_path}/it's here"
    old = write_bucketed(rows(1, 2, None), "replaced_rows", folder, ["k"], 4)
    old.explain()  # planned before the table moves on
    new = write_bucketed(rows(3, 3), "replaced_rows", folder, ["k"], 4)
    assert sorted(r.k for r in new.collect()) == [3, 3]
    assert sorted(r.k for r in spark.table("replaced_rows").collect()) == [3, 3]
    assert sorted(r.k for r in old.collect()) == [1, 2]
    with pytest.raises(ValueError, match="buckets"):
        write_bucketed(rows(4), "replaced_rows", folder, ["k"], 8)
    assert write_bucketed(rows(), "replaced_rows", folder, ["k"], 4).count() == 0
