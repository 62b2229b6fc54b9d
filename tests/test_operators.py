"""Joins, merges, statistics and parsers on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.operators.merge import upsert_new_wins
from airlake.operators.stats import (
    f_upper_p,
    grouped_correlation,
    grouped_ols,
    t_quantile,
    t_two_sided_p,
)
from airlake.plans import analytics as A
from airlake.sources import json_pages as J
from airlake.sources import xml_pages as X
from airlake.sources.text_pulls import framed_text_records
from airlake.plans.weather_ingest import weather_request_plan


def test_lookback_window_ends_included_and_midnight(spark):
    stations = spark.createDataFrame([(110, "김포공항", "GMP")], "S long, AIRPORT_NAME string, AIRPORT_CODE string")
    flights = spark.createDataFrame(
        [("UF1", "h", "GMP", dt.date(2024, 6, 1), 1000), ("UF2", "h", "GMP", dt.date(2024, 6, 2), 10),
         ("UF3", "h", "XXX", dt.date(2024, 6, 1), 1000), ("UF4", "h", "GMP", dt.date(2024, 6, 1), 2400)],
        "UFID string, target_airport string, AIRPORT string, FLIGHT_DATE date, ETD long",
    )
    weather = spark.createDataFrame(
        [(110, t) for t in ["202406010929", "202406010930", "202406011000", "202406011001", "202406012345",
                            "202406010930"]],
        "S long, TM string",
    )
    got = A.lookback_interval_join(flights, stations, weather).select("UFID", "TM").collect()
    assert sorted(map(tuple, got)) == [
        ("UF1", "202406010930"), ("UF1", "202406010930"), ("UF1", "202406011000"), ("UF2", "202406012345"),
    ]


def test_lookback_matches_plain_range_join(spark, sf01):
    """The bucketed join returns exactly the pairs of the plain range join."""
    from airlake.operators.joins import station_lookup
    from airlake.functions import clocks as C
    from airlake.sources.tables import read_table

    f = station_lookup(read_table(spark, sf01, "flight_records"), read_table(spark, sf01, "station_airports"), how="inner")
    f = f.withColumn("_dep", C.departure_minute("FLIGHT_DATE", "ETD")).alias("l")
    w = read_table(spark, sf01, "weather_obs").withColumn("_obs", C.packed_minute_number("TM")).alias("r")
    plain = f.join(w, (F.col("l.S") == F.col("r.S")) & F.col("r._obs").between(F.col("l._dep") - 30, F.col("l._dep")))
    bucketed = A.lookback_pairs(read_table(spark, sf01, "flight_records"), read_table(spark, sf01, "station_airports"),
                                read_table(spark, sf01, "weather_obs"))
    cols = ["l.UFID", "l.target_airport", "l._dep", "r.TM"]
    assert plain.select(*cols).exceptAll(bucketed.select(*cols)).count() == 0
    assert bucketed.select(*cols).exceptAll(plain.select(*cols)).count() == 0


def test_upsert_new_wins(spark):
    new = spark.createDataFrame([("a", 1, 10), ("a", 1, 20), ("b", 1, 5)], "k string, t long, v long")
    old = spark.createDataFrame([("a", 1, 99), ("c", 1, 7)], "k string, t long, v long")
    out = upsert_new_wins(new, old, ["k", "t"], [F.col("v").desc()])
    assert sorted(map(tuple, out.collect())) == [("a", 1, 20), ("b", 1, 5), ("c", 1, 7)]
    assert sorted(map(tuple, upsert_new_wins(new, out, ["k", "t"], [F.col("v").desc()]).collect())) == sorted(
        map(tuple, out.collect()))
    assert sorted(map(tuple, upsert_new_wins(new, old.limit(0), ["k", "t"], [F.col("v").desc()]).collect())) == [
        ("a", 1, 20), ("b", 1, 5)]


def test_correlation_degenerate_groups(spark):
    rows = [("const", 1, 5.0), ("const", 2, 5.0), ("const", 3, 5.0),
            ("one", 1, 1.0),
            ("nulls", 1, 1.0), ("nulls", 2, None), ("nulls", 3, 3.0), ("nulls", 4, 4.5)]
    df = spark.createDataFrame(rows, "g string, y long, x double")
    got = {r.g: r.x for r in grouped_correlation(df, "g", "y", ["x"]).collect()}
    assert got["const"] is None and got["one"] is None
    y, x = np.array([1, 3, 4.0]), np.array([1.0, 3.0, 4.5])
    assert got["nulls"] == pytest.approx(np.corrcoef(y, x)[0, 1], abs=1e-12)


def test_t_and_f_tails():
    assert t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-10)
    assert t_quantile(0.05, 10) == pytest.approx(2.228138851986, abs=1e-9)
    assert t_quantile(0.05, 1) == pytest.approx(12.706204736174707, abs=1e-8)
    assert f_upper_p(3.478049690, 4, 10) == pytest.approx(0.05, abs=1e-8)
    assert t_two_sided_p(0.0, 7) == pytest.approx(1.0)


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    fits, statistics = {}, {}
    t_975 = {"A": 1.972204, "B": 2.004045}  # Student t with 195 and 55 degrees of freedom, from tables
    for g, n in (("A", 200), ("B", 60)):
        X_ = np.column_stack([rng.normal(20, 5, n), rng.uniform(10, 90, n), rng.normal(10100, 3, n), rng.gamma(2, 3, n)])
        y = 3 + X_ @ np.array([0.5, -0.2, 1.5, 0.8]) + rng.normal(0, 4, n)
        y = np.round(y)
        rows += [(g, int(yi), *map(float, xi)) for yi, xi in zip(y, X_)]
        D = np.column_stack([np.ones(n), X_])
        b, *_ = np.linalg.lstsq(D, y, rcond=None)
        resid = y - D @ b
        s2 = resid @ resid / (n - 5)
        se = np.sqrt(np.diag(s2 * np.linalg.inv(D.T @ D)))
        fits[g] = (b, se, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))
        sse, sst = resid @ resid, (y - y.mean()) @ (y - y.mean())
        llf = -n / 2 * (np.log(2 * np.pi) + np.log(sse / n) + 1)
        statistics[g] = {
            "Adj_R_squared": 1 - (sse / (n - 5)) / (sst / (n - 1)), "F_statistic": (sst - sse) / 4 / s2,
            "Log_Likelihood": llf, "AIC": 10 - 2 * llf, "BIC": 5 * np.log(n) - 2 * llf, "Df_Model": 4,
        }
    rows += [("tiny", 1, 1.0, 2.0, 3.0, 4.0), ("tiny", 2, 2.0, 3.0, 4.0, 5.0)]
    rows += [("constant_x", i, 5.0, float(i), float(i * i), 1.0 + i % 3) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, y long, TA double, HM double, PA double, WS10 double")
    out = grouped_ols(df, "g", "y", ["TA", "HM", "PA", "WS10"]).collect()
    by = {(r.g, r.x): r for r in out}
    for g, (b, se, r2) in fits.items():
        for i, name in enumerate(["const", "TA", "HM", "PA", "WS10"]):
            assert by[(g, name)].coef == pytest.approx(b[i], rel=1e-7, abs=1e-7)
            row = by[(g, name)]
            assert row.std_err == pytest.approx(se[i], rel=1e-7)
            assert row.t == pytest.approx(b[i] / se[i], rel=1e-6)
            assert (row.p_value < 0.05) == (abs(row.t) > t_975[g])
            assert (row.conf_low, row.conf_high) == pytest.approx((b[i] - t_975[g] * se[i], b[i] + t_975[g] * se[i]), rel=1e-4)
            for column, value in statistics[g].items():
                assert row[column] == pytest.approx(value, rel=1e-7), column
        assert by[(g, "TA")].R_squared == pytest.approx(r2, abs=1e-10)
        assert by[(g, "TA")].Df_Residuals == by[(g, "TA")].No_Observations - 5
    assert len([k for k in by if k[0] == "tiny"]) == 5
    assert all(by[("tiny", x)].coef is None for x in ["const", "TA", "HM", "PA", "WS10"])
    assert by[("constant_x", "TA")].coef is None


def test_xml_items_parsing(spark):
    # Made-up response bodies: padded text, empty and repeated tags, truncation.
    pages = spark.createDataFrame(
        [(1, "f", 200, "<response><body><items><item><a> x </a><b/><c>1</c><c>2</c></item></items></body></response>"),
         (2, "f", 200, "<response><body><items></items></body></response>"),
         (3, "f", 200, "<response><body><items><item><a>1</a>"),
         (4, "f", 500, ""),
         (5, "f", 200, "<response><header><resultCode>99</resultCode></header></response>")],
        "request_id long, feed string, http_status long, body string",
    )
    got = X.xml_items(pages).collect()
    assert [(r.request_id, r.item_index, dict(r.fields)) for r in got] == [(1, 0, {"a": " x ", "b": None, "c": "2"})]


def test_page_plan_counts(spark):
    def body(total, rows):
        return f"<response><body><items/><numOfRows>{rows}</numOfRows><totalCount>{total}</totalCount></body></response>"

    pages = spark.createDataFrame(
        [(1, "d", "R", "20240601", 1, dt.datetime(2024, 6, 1), 200, body(0, 10)),
         (2, "d", "R", "20240602", 1, dt.datetime(2024, 6, 1), 200, body(20, 10)),
         (3, "d", "R", "20240603", 1, dt.datetime(2024, 6, 1), 200, body(21, 10)),
         (4, "d", "R", "20240604", 1, dt.datetime(2024, 6, 1), 200, body(21, 0))],
        "request_id long, feed string, region string, sch_date string, page_no long, fetched_at timestamp, "
        "http_status long, body string",
    )
    got = sorted((r.sch_date, r.page_no) for r in X.page_plan(pages).collect())
    assert got == [("20240602", 2), ("20240603", 2), ("20240603", 3)]


def test_json_pages(spark):
    # Made-up pages: a record with a number clock and a null, an error envelope, an HTML error page.
    pages = spark.createDataFrame(
        [(1, 7, "R", "20240601", 1, 200, '{"data": [{"STD": "0605", "ETD": 605.0, "IO": null}, {"UFID": "u"}]}'),
         (2, 7, "R", "20240601", 2, 200, '{"data": []}'),
         (3, 8, "R", "20240601", 1, 200, '{"code": -4, "msg": "BUSY"}'),
         (4, 8, "R", "20240601", 2, 500, "<html>502</html>")],
        "request_id long, batch_id long, region string, flight_date string, page_no long, http_status long, body string",
    ).withColumn("fetched_at", F.current_timestamp()).withColumn("per_page", F.lit(50).cast("long"))
    rec = J.json_records(pages).collect()
    assert [(r.request_id, r.rec_index, r.STD, r.ETD, r.IO, r.UFID) for r in rec] == [
        (1, 0, "0605", "605.0", None, None), (1, 1, None, None, None, "u")]
    status = {r.batch_id: (r.pages, r.records, r.status) for r in J.crawl_status(pages).collect()}
    assert status == {7: (2, 2, "complete"), 8: (2, 0, "failed")}


def test_framed_text(spark):
    body = "#a\n#b\n#c\n110 2024   x\n  \n182 y\n#END\n\n"
    pulls = spark.createDataFrame([(1, body), (2, "#a\n#b\n#c\n#END")], "request_id long, body string")
    got = [(r.request_id, r.line_no, list(r.fields)) for r in framed_text_records(pulls).collect()]
    assert got == [(1, 0, ["110", "2024", "x"]), (1, 1, []), (1, 2, ["182", "y"])]


def test_weather_request_plan_example(spark):
    stations = spark.createDataFrame([(110, "김포공항", "GMP")], "S long, AIRPORT_NAME string, AIRPORT_CODE string")
    pulls = spark.sql("SELECT timestamp'2024-05-31 16:00:00 UTC' AS run_at UNION ALL SELECT timestamp'2024-05-31 17:00:00 UTC'")
    got = sorted((r.tm, r.first_tm) for r in weather_request_plan(spark, stations, pulls).collect())
    assert got == [("202406010055", "202405312356"), ("202406010155", "202406010056")]


def test_ols_pvalues_consistent_with_jvm_beta(spark):
    """Cross-check the incomplete beta against Spark's bundled Commons Math."""
    x, a, b = 0.3, 2.5, 0.5
    from airlake.operators.stats import regularized_beta

    try:
        jvm = spark.sql(
            f"SELECT java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
            f"CAST({x} AS DOUBLE), CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
        ).first()[0]
    except Exception:
        pytest.skip("Commons Math not reachable through java_method")
    assert regularized_beta(x, a, b) == pytest.approx(float(jvm), abs=1e-12)
    assert math.isfinite(regularized_beta(x, a, b))


def test_regression_on_real_pairs_matches_numpy(spark, sf001):
    """Per airline, the distributed fit equals a direct least-squares fit."""
    pairs = A.flight_weather_rows(spark, sf001)
    rows = pairs.select("AIRLINE_KOREAN", "DELAY_TIME", "TA", "HM", "PA", "WS10").dropna().collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.AIRLINE_KOREAN, []).append([float(r.DELAY_TIME), r.TA, r.HM, r.PA, r.WS10])
    out = {(r.AIRLINE_KOREAN, r.x): r for r in A.airline_weather_regr(pairs).collect()}
    checked = 0
    for airline, vals in groups.items():
        m = np.array(vals)
        y, X_ = m[:, 0], np.column_stack([np.ones(len(m)), m[:, 1:]])
        if len(m) <= 5 or np.linalg.matrix_rank(X_) < 5:
            continue
        b, *_ = np.linalg.lstsq(X_, y, rcond=None)
        resid = y - X_ @ b
        se = np.sqrt(np.diag(resid @ resid / (len(m) - 5) * np.linalg.inv(X_.T @ X_)))
        for i, name in enumerate(["const", "TA", "HM", "PA", "WS10"]):
            row = out[(airline, name)]
            assert row.coef == pytest.approx(b[i], rel=1e-6, abs=1e-6)
            assert row.std_err == pytest.approx(se[i], rel=1e-6)
        assert out[(airline, "const")].No_Observations == len(m)
        checked += 1
    assert checked > 0
