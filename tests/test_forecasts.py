"""Parking forecasts and the fields of the feeds, against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from airlake import schemas
from airlake.plans import parking_forecast as P
from airlake.plans.feed_fields import LOADED, feed_fields, feed_fields_job
from airlake.sources.tables import read_table

LOTS = "airportKor string, parkingAirportCodeName string, parkingOccupiedSpace long, parkingTotalSpace long, datetm long"


def clock(datetm: int) -> dt.datetime:
    return dt.datetime.strptime(str(datetm), "%Y%m%d%H%M%S")


def plain_usual(rows, r):
    """Mean use of a row's lot in the coming clock hour on earlier days."""
    hour = (clock(r.datetm).hour + 1) % 24
    seen = [o.use_now for o in rows if o[:2] == r[:2] and clock(o.datetm).hour == hour and clock(o.datetm).date() < clock(r.datetm).date()]
    return sum(seen) / len(seen) if seen else None


def test_forecast_beats_simple_ones(spark, sf01):
    rows = P.parking_forecast_job(spark, sf01).collect()
    by_lot = defaultdict(list)
    for r in rows:
        by_lot[r[:2]].append(r)
    errors = defaultdict(float)
    judged = 0
    for lot in by_lot.values():
        lot.sort(key=lambda r: r.datetm)
        for r in lot:
            due = clock(r.datetm) + dt.timedelta(hours=1)
            later = [o.use_now for o in lot if due <= clock(o.datetm) <= due + dt.timedelta(minutes=10)]
            assert r.forecast_for == due and r.actual == (later[0] if later else None) and r.forecast >= 0
            usual = plain_usual(lot, r)
            if later and usual is not None:
                judged += 1
                for name, value in (("forecast", r.forecast), ("now", r.use_now), ("usual", usual)):
                    errors[name] += (value - r.actual) ** 2
    assert judged > 1000 and errors["forecast"] <= 1.05 * min(errors["now"], errors["usual"])


def snapshots(days: int):
    """Made-up lots without a name that are half full at noon and a fifth full an hour later, every day."""
    for day in range(1, days + 1):
        for minute in range(0, 120, 5):
            yield None, None, 50 if minute < 60 else 20, 100, int(f"202406{day:02d}{12 + minute // 60}{minute % 60:02d}00")


def test_no_later_snapshot_changes_a_forecast(spark):
    def forecasts(days):
        rows = P.with_usual_use(P.with_outcome(P.lot_use(spark.createDataFrame(list(snapshots(days)), LOTS))))
        return {r.datetm: (round(r.forecast, 9), r.actual) for r in P.past_forecasts(rows).collect()}

    short, long = forecasts(3), forecasts(6)
    assert len(short) == 72 and all(short[k][0] == long[k][0] for k in short)
    first, last = long[20240601120000], long[20240606120000]
    assert first == (0.5, 0.2) and last[0] == pytest.approx(0.2, abs=0.03)


def test_kept_model_and_odd_snapshots(spark, tmp_path):
    folder = str(tmp_path)
    P.keep_model(P.with_usual_use(P.with_outcome(P.lot_use(spark.createDataFrame(list(snapshots(5)), LOTS)))), folder)
    new = [
        (None, None, 50, 100, 20240701123000), ("new", "lot", 70, 100, 20240701123000), (None, None, 50, 0, 20240701123000),
        (None, None, None, 100, 20240701123000), (None, None, 50, 100, 20240701126000), (None, None, 50, 100, None),
    ]
    got = {r.airportKor: r.forecast for r in P.forecast_new(spark.createDataFrame(new, LOTS), folder).collect()}
    assert got == pytest.approx({None: 0.2, "new": 0.7}, abs=0.03)
    nothing = P.with_usual_use(P.with_outcome(P.lot_use(spark.createDataFrame([], LOTS))))
    assert P.past_forecasts(nothing).collect() == []


def plain_fields(flight_pages, xml_pages):
    """Records, filled ones and days per feed and field."""
    held, total = defaultdict(list), defaultdict(int)
    for p in flight_pages:
        try:
            data = json.loads(p.body)["data"] if p.http_status == 200 else []
        except (ValueError, KeyError, TypeError):
            continue
        for record in data:
            total["flights"] += 1
            for name, value in record.items():
                held["flights", name].append((p.flight_date, value not in (None, "")))
    for p in xml_pages:
        try:
            items = ET.fromstring(p.body).findall("body/items/item") if p.http_status == 200 else []
        except ET.ParseError:
            continue
        for item in items:
            total[p.feed] += 1
            for name, filled in {c.tag: bool(c.text) or len(c) > 0 for c in item}.items():
                held[p.feed, name].append((p.sch_date, filled))
    for feed, fields in LOADED.items():
        for name in fields:
            held[feed, name] += []
    return {
        (feed, name, name in LOADED.get(feed, []), len(v), sum(f for _, f in v), total[feed], min((d for d, _ in v), default=None), max((d for d, _ in v), default=None))
        for (feed, name), v in held.items()
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_fields(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = plain_fields(*(read_table(spark, data, t).collect() for t in ("flight_pages", "xml_pages")))
    assert set(map(tuple, feed_fields_job(spark, data).collect())) == want


def test_repeated_nested_and_missing_fields(spark):
    when = dt.datetime(2024, 6, 1)
    bodies = ['{"data": [{"UFID": "x", "UFID": "", "ufid": {"a": 1}}, {}, 5]}', '{"error": 1}']
    pages = spark.createDataFrame([(i, 1, "R", "20240601", 1, 100, when, 200, b) for i, b in enumerate(bodies)], schemas.TABLES["flight_pages"])
    body = "<response><body><items><item><cityCode>a</cityCode><cityCode/><more><b/></more></item><item/></items></body></response>"
    row = {"request_id": 1, "feed": "city_codes", "sch_date": "20240101", "page_no": 1, "fetched_at": when, "http_status": 200, "body": body, "region": "R"}
    xml = spark.createDataFrame([tuple(row[c] for c in schemas.TABLES["xml_pages"].fieldNames())], schemas.TABLES["xml_pages"])
    got = {(r.feed, r.field): (r.records, r.filled, r.feed_records) for r in feed_fields(pages, xml).collect() if r.records}
    assert got == {("flights", "UFID"): (1, 0, 3), ("flights", "ufid"): (1, 1, 3), ("city_codes", "cityCode"): (1, 0, 2), ("city_codes", "more"): (1, 1, 2)}
