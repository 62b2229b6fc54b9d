"""Feed text that is easily misread: item forms, child names, numbers and times. All bodies are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airlake.functions.clocks import coerce_clock
from airlake.functions.numbers import decimal_number
from airlake.functions.parking import snapshot_wall_clock
from airlake.operators.stats import regularized_beta
from airlake.plans import flight_ingest
from airlake.plans.quarantine import json_problems, xml_problems
from airlake.sources.json_pages import page_records
from airlake.sources.parking import derived_lots
from airlake.sources.tables import read_table
from airlake.sources.xml_pages import feed_items, xml_items


def test_items_of_every_form_give_a_row(spark):
    items = """<item id="1"/><item/><item><floor>A</floor><parking>5</parking>
<parkingarea>10</parkingarea><datetm>20240601001700.1</datetm></item><x><item n="a>b">
  <floor>B</floor></item ></x><items><item><floor>C</floor></item></items>"""
    polls = spark.createDataFrame(
        [("r", "INT", dt.datetime(2024, 6, 1), 200, f"<response><body>{items}</body></response>")],
        "request_id string, airport_code string, polled_at timestamp, http_status long, body string",
    )
    rows = derived_lots(polls).collect()
    assert sorted(r.parkingAirportCodeName or "" for r in rows) == ["", "", "A", "B", "C"]
    assert [r.parkingTotalSpace for r in rows if r.parkingAirportCodeName == "A"] == [10]


def test_child_names_keep_their_case(spark):
    body = "<response><body><items><item><CITY>X</CITY><city>y</city></item><item><City>Z</City></item></items></body></response>"
    pages = spark.createDataFrame([(200, body)], "http_status long, body string")
    assert [r.city for r in feed_items(pages, ["city"]).collect()] == ["y", None]


def test_numbers_are_decimal(spark):
    cases = {"0605": 605, "605.0": 605, " 7 ": 7, "1e2": 100, "605d": 0, "0x1p3": 0, "NaN": 0, "Infinity": 0, "06:05": 0, "": 0, None: 0}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select(coerce_clock("t"), decimal_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == list(cases.values())
    assert [r[1] for r in rows][4:] == [None] * 7


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([(20240601001760,), (20240601001759,)], "t long").select(snapshot_wall_clock("t")).collect()
    assert [r[0] for r in rows] == [None, dt.datetime(2024, 6, 1, 0, 17, 59)]


def test_incomplete_beta():
    for x, a, b in ((0.3, 2, 5), (0.9, 7, 3), (0.01, 1, 9)):
        n = a + b - 1
        assert regularized_beta(x, a, b) == pytest.approx(sum(math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1)), rel=1e-12)
    assert regularized_beta(0.5, 5e5, 5e5) == pytest.approx(0.5, rel=1e-6)


def test_rerun_of_one_region_keeps_the_others(spark, sf001, monkeypatch):
    from airlake.warehouse import warehouse_for

    first = read_table(spark, sf001, "flight_pages")
    other = lambda c: F.concat(F.lit("other "), c) if first.schema[c].dataType.simpleString() == "string" else F.col(c) + 10**9
    again = first.withColumns({c: other(c) for c in ("region", "batch_id", "request_id")})
    pages = first.unionByName(again).cache()
    folder = f"{sf001}-regions"  # names the warehouse only
    run = lambda kept: monkeypatch.setattr(flight_ingest, "read_table", lambda *_: kept) or flight_ingest.raw_flights_job(spark, folder).count()
    region = first.select("region").orderBy("region").first()[0]
    everything, some = run(pages), run(pages.where(F.col("region") == region))
    assert 0 < some < everything
    assert spark.read.parquet(warehouse_for(spark, folder).raw("flight_data")).count() == everything
    assert run(pages.withColumn("http_status", F.lit(500).cast("long"))) == 0


def test_json_bodies_are_read_strictly(spark):
    # Each made-up body with the reason it is unusable for (None: usable) and its records' first clock.
    cases = {
        '{"data": [{"STD": 1.50E3, "ETD": 0.12345678901234567890123}, {"STD": "say \\"STD\\": 5,"}]}': (None, ["1.50E3", 'say "STD": 5,']),
        '{"data": ["x", {"STD": null}]}\n': (None, [None, None]),
        '{"data": []}': (None, []),
        '{"data": {}}': ("error_envelope", []), "[]": ("error_envelope", []), "123": ("error_envelope", []),
        "null": ("error_envelope", []), '{"data": null}': ("error_envelope", []),
        "{'data': []}": ("malformed", []), '{"data": []} more': ("malformed", []), '{"data": []} }': ("malformed", []),
        '{"data": []}, {"data": []}': ("malformed", []), "": ("malformed", []), "<html>": ("malformed", []),
    }
    pages = spark.createDataFrame(
        [(i, 1, "R", "20240601", 1, 200, b) for i, b in enumerate(cases)],
        "request_id long, batch_id long, region string, flight_date string, page_no long, http_status long, body string",
    )
    reasons = {r.request_id: r.reason for r in json_problems(pages).collect()}
    assert [reasons.get(i) for i in range(len(cases))] == [reason for reason, _ in cases.values()]
    records = page_records(pages).orderBy("request_id", "rec_index").collect()
    assert [r.STD for r in records] == [std for _, stds in cases.values() for std in stds]
    assert records[0].ETD == "0.12345678901234567890123"


def test_text_after_the_xml_root_is_malformed(spark):
    good = "<response><body><items><item><a>1</a></item></items></body></response>"
    bodies = [good, f'<?xml version="1.0"?>\n<!-- made up -->{good}\n<!-- end -->\n', f"{good} more", f"{good}<x/>", f"{good}&amp;"]
    pages = spark.createDataFrame([(i, "f", 200, b) for i, b in enumerate(bodies)], "request_id long, feed string, http_status long, body string")
    assert sorted(r.request_id for r in xml_items(pages).collect()) == [0, 1]
    assert sorted((r.request_id, r.reason) for r in xml_problems(pages, "f").collect()) == [(i, "malformed") for i in (2, 3, 4)]
