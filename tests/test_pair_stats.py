"""Statistics from the moments of each side equal those over the joined pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airlake.plans import analytics as A
from airlake.sinks.versions import current_version
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for


def same(got, want, keys) -> None:
    got, want = ({tuple(r[k] for k in keys): r.asDict() for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys()
    for key, row in want.items():
        for name, value in row.items():
            assert got[key][name] == (pytest.approx(value, rel=1e-6, abs=1e-8) if isinstance(value, float) else value), (key, name)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Flights and observations with nulls, constant columns, repeats, missing clocks and a lone pair."""
    rnd = random.Random(5)
    day = dt.date(2024, 6, 1)
    flights = [(a, rnd.choice(["GMP", "CJU", None, "XXX"]), day, 1000 + rnd.randrange(50), 1000 + rnd.randrange(59))
               for a in ("A", "B", "nan", None) for _ in range(40)]
    flights += [("steady", "GMP", day, 1000, 1010)] * 5 + [("none", "GMP", day, 1099, 1010)] * 2
    flights += [("still", "FLAT", day, 1000 + i, 1030) for i in range(9)] + [("late", "GMP", day, 1000, 0), ("lone", "ONE", day, 5, 10)]
    weather = [(s, f"20240601{h:02}{m:02}", rnd.choice([None, 1.5, 2.0, 7.0]), rnd.uniform(10, 90), rnd.gauss(10130, 4),
                rnd.choice([float("nan"), 180.0, 201.0, -999.0, 215.0])) for s in (1, 2, 99) for h in (9, 10) for m in range(60)]
    weather += weather[60:80] + [(3, f"2024060110{m}", 0.1, 50.1, 10000.3, 20.7) for m in range(10, 40)] + [(4, "202406010001", 1.0, 2.0, 3.0, 4.0)]
    return (
        spark.createDataFrame(flights, "AIRLINE_KOREAN string, AIRPORT string, FLIGHT_DATE date, STD long, ETD long"),
        spark.createDataFrame([(1, "a", "GMP"), (2, "b", "CJU"), (3, "c", "FLAT"), (4, "d", "ONE"), (5, "e", None)],
                              "S long, AIRPORT_NAME string, AIRPORT_CODE string"),
        spark.createDataFrame(weather, "S long, TM string, WS10 double, HM double, PA double, TA double"),
    )


def test_odd_rows(odd_rows):
    pairs = A.flight_weather(*odd_rows)
    same(A.delay_weather_corr(*odd_rows), A.airline_weather_corr(pairs), ["AIRLINE_KOREAN"])
    same(A.delay_weather_regr(*odd_rows), A.airline_weather_regr(pairs), ["AIRLINE_KOREAN", "x"])


def test_whole_tables(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("flight_records", "station_airports", "weather_obs")]
    pairs = A.flight_weather(*tables)
    same(A.delay_weather_corr(*tables), A.airline_weather_corr(pairs), ["AIRLINE_KOREAN"])
    same(A.delay_weather_regr(*tables), A.airline_weather_regr(pairs), ["AIRLINE_KOREAN", "x"])


def test_no_flight_is_shuffled_for_weather_of_other_stations(spark, sf01):
    plan = A.flight_weather(*A.lookback_inputs(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(S" not in plan


def test_no_pairs_are_made(odd_rows):
    plan = A.delay_weather_corr(*odd_rows)._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" not in plan and plan.count("partial_sum") >= 3
    # Observations are copied at the border of a day only, and not to every minute after them.
    assert "RangeFrame, -30" in plan and plan.count("explode(sequence(") == 1 and "/ 1440" in plan


def test_days_add_up(spark, sf01, tmp_path):
    """Days loaded one by one, one of them twice, equal the full run; a night flight meets the evening before."""
    data_dir = str(tmp_path / "in")
    flights, stations, weather = (read_table(spark, sf01, t) for t in ("flight_records", "station_airports", "weather_obs"))
    days = sorted(r[0] for r in flights.select("FLIGHT_DATE").distinct().collect())
    night = flights.limit(40).withColumn("ETD", F.lit(5)).withColumn("STD", F.lit(1)).withColumn("FLIGHT_DATE", F.lit(days[-1]))
    for name, table in (("flight_records", flights.unionAll(night)), ("station_airports", stations), ("weather_obs", weather)):
        table.write.parquet(f"{data_dir}/{name}.parquet")
    assert len(days) > 1
    for day in [*days, days[0]]:
        got = A.airline_weather_daily_job(spark, data_dir, day.isoformat())
    tables = [read_table(spark, data_dir, t) for t in ("flight_records", "station_airports", "weather_obs")]
    pairs = A.flight_weather(*tables)
    same(got, A.airline_weather_corr(pairs), ["AIRLINE_KOREAN"])
    same(A.airline_weather_daily_job(spark, data_dir), A.airline_weather_corr(pairs), ["AIRLINE_KOREAN"])
    regr = warehouse_for(spark, data_dir).analytics("airline_weather_regr")
    same(spark.read.parquet(current_version(spark, regr)), A.airline_weather_regr(pairs), ["AIRLINE_KOREAN", "x"])


def test_a_daily_run_reads_one_day(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("flight_records", "weather_obs")]
    flights, weather = A.rows_for_days(*tables, dt.date(2024, 6, 2), dt.date(2024, 6, 2))
    plan = flights._jdf.queryExecution().executedPlan().toString() + weather._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(FLIGHT_DATE,2024-06-02)" in plan and "GreaterThanOrEqual(TM,202406012330), LessThan(TM,20240603)" in plan
