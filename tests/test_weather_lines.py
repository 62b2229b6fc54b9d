from __future__ import annotations

from airlake import schemas
from airlake.plans.weather_ingest import type_weather_lines
from airlake.sources.tables import read_table
from airlake.sources.text_pulls import framed_text_records


def test_lines_are_split_once(spark, sf001):
    pulls = read_table(spark, sf001, "weather_pulls")
    lines = framed_text_records(pulls, keep=("request_id", "run_at", "fetched_at"), stations=schemas.HUB_STATIONS)
    plan = type_weather_lines(lines)._jdf.queryExecution().executedPlan().toString()
    # Three times the body is trimmed, and once each line.
    assert 0 < plan.count("regexp_replace(") <= 4


def test_lines_of_other_stations_are_left_out(spark):
    # The bodies are made up for this test.
    bodies = [(1, "#\n#\n#\n 110 a b\n999 c\n\n+113\td\n#END\n"), (2, "#\n#\n#\n#END"), (3, None)]
    pulls = spark.createDataFrame(bodies, "request_id long, body string")
    everything = [(1, 0, ["110", "a", "b"]), (1, 1, ["999", "c"]), (1, 2, []), (1, 3, ["+113", "d"])]
    assert sorted(map(tuple, framed_text_records(pulls).collect())) == everything
    assert sorted(map(tuple, framed_text_records(pulls, stations=(110, 113)).collect())) == [everything[0], everything[3]]
