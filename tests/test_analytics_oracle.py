"""Analytics queries against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from airlake.plans import analytics as A
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_flight_delays(spark, sf01, con):
    n = assert_same_rows(A.flight_delays_job(spark, sf01), con, A.FLIGHT_DELAYS_SQL)
    assert n > 0


def test_flight_clock_fields(spark, sf01, con):
    assert_same_rows(A.flight_clock_fields_job(spark, sf01), con, A.FLIGHT_CLOCK_FIELDS_SQL)


def test_hub_weather_minutes(spark, sf01, con):
    assert_same_rows(A.hub_weather_minutes_job(spark, sf01), con, A.HUB_WEATHER_MINUTES_SQL)


def test_scheduled_minute_join(spark, sf01, con):
    n = assert_same_rows(A.scheduled_minute_join_job(spark, sf01), con, A.SCHEDULED_MINUTE_JOIN_SQL)
    assert n > 0


def test_delayed_30m_weather_ordered(spark, sf01, con):
    n = assert_same_rows(
        A.delayed_30m_weather_job(spark, sf01), con, A.DELAYED_30M_WEATHER_SQL, ordered=True
    )
    assert n > 0


def test_lookback_interval_join(spark, sf01, con):
    n = assert_same_rows(A.lookback_interval_join_job(spark, sf01), con, A.LOOKBACK_INTERVAL_JOIN_SQL)
    assert n > 0


def test_flight_weather(spark, sf01, con):
    assert_same_rows(A.flight_weather_job(spark, sf01), con, A.FLIGHT_WEATHER_SQL)


def test_airline_weather_corr(spark, sf01, con):
    assert_same_rows(A.airline_weather_corr_job(spark, sf01), con, A.AIRLINE_WEATHER_CORR_SQL)


def test_weather_daily_compaction(spark, sf01, con):
    assert_same_rows(A.weather_daily_compaction_job(spark, sf01), con, A.WEATHER_DAILY_COMPACTION_SQL)


def test_flight_map_second_run_changes_nothing(spark, sf001):
    from airlake.plans import routes as R

    first = sorted(tuple(r) for r in R.flight_map_job(spark, sf001, run_date="2024-06-29").collect())
    second = sorted(tuple(r) for r in R.flight_map_job(spark, sf001, run_date="2024-06-30").collect())
    assert first == second and first


def test_daily_refresh_publishes_the_same_tables(spark, sf001):
    from airlake.plans import routes as R
    from airlake.plans.refresh import analytics_daily_refresh_job
    from airlake.sinks.versions import current_version
    from airlake.warehouse import warehouse_for

    def rows(df):
        def norm(v):
            return float(f"{v:.10g}") if isinstance(v, float) else v

        return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)

    summary = {r.table: r.rows for r in analytics_daily_refresh_job(spark, sf001, "2024-06-30").collect()}
    wh = warehouse_for(spark, sf001)
    published = {name: rows(spark.read.parquet(current_version(spark, wh.analytics(name)))) for name in summary}
    assert {k: len(v) for k, v in published.items()} == summary
    assert published["flight_weather"] == rows(A.flight_weather_rows(spark, sf001))
    # Sums over the published table and over the join add in different orders.
    assert published["airline_weather_corr"] == rows(A.airline_weather_corr(A.flight_weather_rows(spark, sf001)))
    assert published["flight_data"] == rows(A.flight_delays(A.read_table(spark, sf001, "flight_records")))
    assert published["flight_map"] == rows(R.flight_map_job(spark, sf001, "2024-06-30"))


ODD_CASES = [
    ("flight_delays", A.flight_delays_job, A.FLIGHT_DELAYS_SQL),
    ("flight_clock_fields", A.flight_clock_fields_job, A.FLIGHT_CLOCK_FIELDS_SQL),
    ("hub_weather_minutes", A.hub_weather_minutes_job, A.HUB_WEATHER_MINUTES_SQL),
    ("scheduled_minute_join", A.scheduled_minute_join_job, A.SCHEDULED_MINUTE_JOIN_SQL),
    ("delayed_30m_weather", A.delayed_30m_weather_job, A.DELAYED_30M_WEATHER_SQL),
    ("lookback_interval_join", A.lookback_interval_join_job, A.LOOKBACK_INTERVAL_JOIN_SQL),
    ("flight_weather", A.flight_weather_job, A.FLIGHT_WEATHER_SQL),
    ("airline_weather_corr", A.airline_weather_corr_job, A.AIRLINE_WEATHER_CORR_SQL),
    ("weather_daily_compaction", A.weather_daily_compaction_job, A.WEATHER_DAILY_COMPACTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_tables_match_duckdb(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
