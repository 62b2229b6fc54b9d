"""Physical plans keep the shapes that scale: no pair explosions, no Python on
fact rows, limits and partial aggregates before shuffles, pushed-down scans."""

from __future__ import annotations

import pytest

from airlake import schemas
from airlake.plans import analytics as A
from airlake.plans import dashboards as D
from airlake.plans import flight_ingest as FI
from airlake.plans import parking_ingest as P
from airlake.plans import routes as R
from airlake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_pair_explosion(text: str) -> None:
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def no_python(text: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in text


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return {name: read_table(spark, sf01, name) for name in schemas.TABLES}


def test_lookback_join_is_an_equi_join(tables):
    t = plan(A.flight_weather(tables["flight_records"], tables["station_airports"], tables["weather_obs"]))
    no_pair_explosion(t)
    no_python(t)
    assert "_bucket" in t


def test_scheduled_minute_join_filters_at_the_scan(tables):
    df = A.delayed_30m_weather(tables["flight_records"], tables["weather_obs"], tables["station_airports"])
    t = plan(df)
    no_pair_explosion(t)
    no_python(t)
    scan = next(line for line in t.splitlines() if "FileScan" in line and "flight_records" in line)
    assert "DataFilters" in scan and ">= 30)" in scan
    assert "RMK_KOR" not in scan and "UFID" not in scan


def test_route_map_limits_before_the_shuffle(spark, tables):
    empty = spark.createDataFrame([], schemas.FLIGHT_MAP)
    t = plan(R.flight_map(tables["flight_records"], tables["city_codes"], tables["airport_coords"], empty))
    no_pair_explosion(t)
    no_python(t)
    assert "WindowGroupLimit" in t and "Partial" in t


def test_statistics_aggregate_before_python(tables):
    pairs = A.flight_weather(tables["flight_records"], tables["station_airports"], tables["weather_obs"])
    corr = plan(A.airline_weather_corr(pairs))
    no_python(corr)
    assert "partial_regr_sxy" in corr
    regr = plan(A.airline_weather_regr(pairs))
    assert "partial_covar_pop" in regr
    below = regr.partition("MapInPandas")[2]
    assert "HashAggregate" in below and "BroadcastHashJoin" in below


def test_dedupes_are_partial_aggregates(tables):
    for df in (P.raw_parking(tables["parking_polls"]), P.first_poll_per_hour(tables["parking_polls"]),
               D.route_delays(tables["flight_records"])):
        t = plan(df)
        no_python(t)
        assert "partial_" in t


def test_ingest_has_no_python(tables):
    for df in (FI.raw_flight_rows(tables["flight_pages"]), FI.flight_landing(tables["flight_pages"])):
        t = plan(df)
        no_python(t)
        no_pair_explosion(t)


def test_lookback_join_finds_one_list_per_flight(tables):
    """The join compares keys only; observations out of range are left out while the list is unfolded."""
    t = plan(A.flight_weather(tables["flight_records"], tables["station_airports"], tables["weather_obs"]))
    join = next(line for line in t.splitlines() if "Join" in line and "_slot" in line)
    assert "_obs" not in join and "_dep" not in join
    assert "Generate explode(_served" in t
