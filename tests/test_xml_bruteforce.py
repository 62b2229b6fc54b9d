"""XML and response jobs against a brute-force parse of every body in Python."""

from __future__ import annotations

import json
import math
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from airlake.plans import parking_ingest, quarantine, schedules
from airlake.sources.tables import read_table

HUBS = {"김포", "인천", "제주"}


def _parse(body):
    try:
        return ET.fromstring(body.encode("utf-8"))
    except (ET.ParseError, AttributeError):
        return None


def _items(root):
    body = root.find("body") if root is not None else None
    if body is None:
        return None
    items = body.find("items")
    return [] if items is None else items.findall("item")


def _fields(item, leaf_only=False):
    out = {}
    for child in item:
        if leaf_only and len(child):
            continue
        out[child.tag] = child.text if child.text not in (None, "") else None
    return out


@pytest.fixture(scope="module")
def xml_rows(spark, sf01):
    return read_table(spark, sf01, "xml_pages").collect()


def test_xml_items(spark, sf01, xml_rows):
    want = Counter()
    for r in xml_rows:
        root = _parse(r.body) if r.http_status == 200 else None
        for i, item in enumerate(_items(root) or []):
            want[(r.request_id, r.feed, i, tuple(sorted(_fields(item, leaf_only=True).items())))] += 1
    got = Counter()
    for r in schedules.xml_items_job(spark, sf01).collect():
        kept = {k: v for k, v in r.fields.items() if v is None or "<" not in v}
        got[(r.request_id, r.feed, r.item_index, tuple(sorted(kept.items())))] += 1
    assert got == want and sum(want.values()) > 0


@pytest.mark.parametrize(
    "feed,job,fields,ends",
    [
        ("domestic", schedules.domestic_schedule_job, schedules.DOMESTIC_FIELDS, ("arrivalcity", "startcity")),
        ("international", schedules.international_schedule_job, schedules.INTERNATIONAL_FIELDS, ("airport", "city")),
        ("city_codes", schedules.airport_codes_job, schedules.CITY_CODE_FIELDS, None),
    ],
)
def test_feed_items(spark, sf01, xml_rows, feed, job, fields, ends):
    want = Counter()
    for r in xml_rows:
        if r.feed != feed or r.http_status != 200:
            continue
        for item in _items(_parse(r.body)) or []:
            f = _fields(item)
            if ends and not (f.get(ends[0]) in HUBS or f.get(ends[1]) in HUBS):
                continue
            row = tuple(f.get(c) for c in fields)
            want[((r.sch_date,) if ends else ()) + row] += 1
    cols = (["sch_date"] if ends else []) + list(fields)
    got = Counter(tuple(r[c] for c in cols) for r in job(spark, sf01).collect())
    assert got == want and sum(want.values()) > 0


def _lots(rows):
    out = []
    for r in rows:
        if r.http_status != 200:
            continue
        root = _parse(r.body)
        if root is None:
            continue
        if r.airport_code in ("GMP", "CJU"):
            for item in _items(root) or []:
                f = _fields(item)
                deg = None
                text = f.get("parkingCongestionDegree") or ""
                digits = ""
                for ch in text:
                    if not ch.isdigit():
                        break
                    digits += ch
                if digits:
                    deg = min(int(digits), 100)
                when = (f.get("sysGetdate") or "") + (f.get("sysGettime") or "")
                when = "".join(ch for ch in when if ch.isdigit()) if f.get("sysGetdate") and f.get("sysGettime") else ""
                out.append((r.request_id, r.airport_code, r.polled_at, f.get("airportKor"),
                            f.get("parkingAirportCodeName"), f.get("parkingCongestion"), deg,
                            _int(f.get("parkingOccupiedSpace")), _int(f.get("parkingTotalSpace")),
                            int(when) if when else None))
        else:
            for item in root.iter("item"):
                f = _fields(item)
                occ, tot = _int(f.get("parking")), _int(f.get("parkingarea"))
                label = deg = None
                if occ is not None and tot not in (None, 0):
                    d = occ / tot * 100.0
                    label = "원활" if d <= 90 else ("혼잡" if d <= 95 else "만차")
                    deg = 100 if d > 95 else math.trunc(d)
                dt = f.get("datetm")
                out.append((r.request_id, r.airport_code, r.polled_at, "인천국제공항", f.get("floor"), label, deg,
                            occ, tot, _int(dt[:14]) if dt else None))
    return out


def _int(v):
    try:
        return int(v.strip())
    except (AttributeError, ValueError):
        return None


def test_parking_landing_and_raw(spark, sf01):
    polls = read_table(spark, sf01, "parking_polls").collect()
    lots = _lots(polls)
    want = Counter((rid, code, *rest) for rid, code, _, *rest in lots)
    got = Counter(tuple(r) for r in parking_ingest.parking_landing_job(spark, sf01).collect())
    assert got == want and sum(want.values()) > 0

    first = {}
    for rid, code, at, kor, lot, cong, deg, occ, tot, when in lots:
        key = (kor, lot, when)
        if key not in first or (at, rid) < first[key][0]:
            first[key] = ((at, rid), (kor, lot, cong, deg, occ, tot, when))
    raw = Counter(v for _, v in first.values())
    assert Counter(tuple(r) for r in parking_ingest.raw_parking_job(spark, sf01).collect()) == raw


def test_bad_response_quarantine(spark, sf01):
    want = set()
    for r in read_table(spark, sf01, "flight_pages").collect():
        if r.http_status != 200:
            want.add(("flight_pages", r.request_id, "http"))
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            want.add(("flight_pages", r.request_id, "malformed"))
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            want.add(("flight_pages", r.request_id, "error_envelope"))
    for table in ("xml_pages", "parking_polls"):
        for r in read_table(spark, sf01, table).collect():
            root = _parse(r.body)
            if r.http_status != 200:
                want.add((table, r.request_id, "http"))
            elif root is None:
                want.add((table, r.request_id, "malformed"))
            elif root.find("body") is None:
                want.add((table, r.request_id, "error_envelope"))
    for r in read_table(spark, sf01, "weather_pulls").collect():
        if len(r.body.strip().split("\n")) <= 4:
            want.add(("weather_pulls", r.request_id, "empty"))
    got = [tuple(r) for r in quarantine.bad_response_quarantine_job(spark, sf01).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want and want


def test_page_plan_on_data(spark, sf01, xml_rows):
    latest = {}
    for r in xml_rows:
        if r.page_no != 1 or r.http_status != 200:
            continue
        root = _parse(r.body)
        body = root.find("body") if root is not None else None
        if body is None:
            continue
        total, size = _int(body.findtext("totalCount")), _int(body.findtext("numOfRows"))
        if total is None or size is None or size <= 0:
            continue
        key = (r.feed, r.region, r.sch_date)
        if key not in latest or (r.fetched_at, r.request_id) > latest[key][0]:
            latest[key] = ((r.fetched_at, r.request_id), total, size)
    want = sorted(
        (*key, p) for key, (_, total, size) in latest.items() for p in range(2, -(-total // size) + 1)
    )
    got = sorted(tuple(r) for r in schedules.page_plan_job(spark, sf01).collect())
    assert got == want and want


def test_parking_time_keys_on_data(spark, sf01):
    import datetime as dt

    got = parking_ingest.parking_time_keys_job(spark, sf01).collect()
    assert got
    for r in got:
        text = str(r.datetm) if r.datetm is not None else ""
        try:
            w = dt.datetime.strptime(text, "%Y%m%d%H%M%S") if len(text) == 14 else None
        except ValueError:
            w = None
        if w is None:
            assert (r.kst_date, r.kst_hour, r.kst_minute, r.slot_start, r.slot_end) == (None,) * 5
            continue
        start = w.replace(minute=w.minute - w.minute % 5, second=0)
        assert (r.kst_date, r.kst_hour, r.kst_minute) == (w.strftime("%Y/%m/%d"), w.strftime("%H"), w.strftime("%M"))
        assert (r.slot_start, r.slot_end) == (start, start + dt.timedelta(minutes=5))
