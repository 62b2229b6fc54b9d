"""Dashboard tables against SQL and a brute-force pandas computation."""

from __future__ import annotations

import math

from airlake.functions.parking import FULL
from airlake.plans import dashboards as D
from airlake.plans.parking_ingest import raw_parking
from airlake.sources.tables import read_table
from tests.oracle import assert_same_rows, duck


def test_airline_delay_bands(spark, sf01):
    assert_same_rows(D.airline_delay_bands_job(spark, sf01), duck(sf01), D.AIRLINE_DELAY_BANDS_SQL)


def test_parking_occupancy_brute_force(spark, odd):
    lots = raw_parking(read_table(spark, odd, "parking_polls")).toPandas()
    want = {}
    for r in lots.itertuples():
        t = str(r.datetm) if r.datetm is not None and not (isinstance(r.datetm, float) and math.isnan(r.datetm)) else ""
        t = t.split(".")[0]
        hour = None
        if len(t) == 14 and t.isdigit():
            try:
                import datetime as dt

                hour = dt.datetime(int(t[:4]), int(t[4:6]), int(t[6:8]), int(t[8:10]))
            except ValueError:
                hour = None
        key = (r.airportKor, r.parkingAirportCodeName, hour)
        occ, tot = r.parkingOccupiedSpace, r.parkingTotalSpace
        pct = None
        if tot is not None and occ is not None and not math.isnan(tot) and not math.isnan(occ) and tot != 0:
            pct = occ / tot * 100.0
        full = None if r.parkingCongestion is None else int(r.parkingCongestion == FULL)
        want.setdefault(key, []).append((pct, full))
    got = {
        (r.airportKor, r.parkingAirportCodeName, r.kst_hour): r
        for r in D.parking_occupancy_hourly_job(spark, odd).collect()
    }
    assert set(got) == set(want)
    for key, vals in want.items():
        pcts = [p for p, _ in vals if p is not None]
        fulls = [f for _, f in vals if f is not None]
        row = got[key]
        assert row.snapshots == len(vals)
        assert (row.mean_occupancy_pct is None) == (not pcts)
        if pcts:
            assert math.isclose(row.mean_occupancy_pct, sum(pcts) / len(pcts), rel_tol=1e-9)
            assert math.isclose(row.peak_occupancy_pct, max(pcts), rel_tol=1e-12)
        if fulls:
            assert math.isclose(row.full_share, sum(fulls) / len(fulls), rel_tol=1e-12)


def test_route_delays(spark, sf01):
    out = D.route_delays_job(spark, sf01)
    assert_same_rows(out.drop("median_delay_minutes"), duck(sf01), D.ROUTE_DELAY_COUNTS_SQL)
    con = duck(sf01)
    exact = {
        tuple(r[:3]): (r[3], r[4])
        for r in con.execute(
            "SELECT BOARDING_KOR, ARRIVED_KOR, FLIGHT_DATE, quantile_disc(dm, 0.5), count(dm) FROM ("
            + D.ROUTE_DELAY_COUNTS_SQL.split("FROM (", 1)[1].rsplit(")", 1)[0]
            + ") GROUP BY ALL"
        ).fetchall()
    }
    for r in out.collect():
        med, n = exact[(r.BOARDING_KOR, r.ARRIVED_KOR, r.FLIGHT_DATE)]
        if n == 0:
            assert r.median_delay_minutes is None
        elif n <= 50:
            assert r.median_delay_minutes == med
