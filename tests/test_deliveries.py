"""Deliveries with other columns, and the live flight board."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from airlake import schemas
from airlake.sinks.deliveries import append_delivery, delivery_log, read_deliveries
from airlake.streaming.flight_board import board_rows, flight_board_batch, read_flight_board, start_flight_board_stream


def test_deliveries_are_compared_with_the_table(spark, tmp_path):
    table, declared = str(tmp_path / "table"), schemas.struct_type(("a", schemas.S), ("n", spark.range(1).select(F.col("id").cast("int")).schema[0].dataType))
    rows = lambda values, columns: spark.createDataFrame(values, columns)
    assert read_deliveries(spark, table, declared).count() == 0
    assert append_delivery(rows([("x", 1)], "a string, n int"), table, "1", declared) is None
    assert append_delivery(rows([(2**40, "y", 0.5)], "n long, a string, new double"), table, "2", declared) is None
    assert append_delivery(rows([(3,)], "n byte"), table, "3", declared) is None
    assert append_delivery(rows([("z", "4")], "a string, n string"), table, "4", declared) == "column n is string, not bigint"
    assert "case only" in append_delivery(rows([("z",)], "A string"), table, "5", declared)
    # A delivery that is sent again isn't appended again.
    assert append_delivery(rows([("x", 1)], "a string, n int"), table, "1", declared) is None
    out = read_deliveries(spark, table, declared)
    assert out.dtypes == [("a", "string"), ("n", "bigint"), ("new", "double")]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([("x", 1, None), ("y", 2**40, 0.5), (None, 3, None)], key=repr)
    refused = delivery_log(spark, table).filter("refused is not null").collect()
    assert [spark.read.parquet(r.folder).count() for r in refused] == [1, 1]


def made_up_pages(spark):
    """Pages fetched out of order, at equal times, by a failed crawl, and with records that lack an id."""
    def page(request_id, hour, records, status=200):
        body = json.dumps({"data": records}) if status == 200 else "error"
        return request_id, 1, "A", "20240601", 1, 50, dt.datetime(2024, 6, 1, hour, tzinfo=dt.timezone.utc), status, body

    flight = lambda ufid, **fields: {"UFID": ufid, "FLIGHT_DATE": "20240601", "STD": "0905", "ETD": "905.0", **fields}
    return [
        page(1, 1, [flight("20240601A", RMK_KOR="first", IO="O"), flight("20240601B", RMK_KOR="only"), flight(None), flight(""), {"RMK_KOR": "x"}]),
        page(4, 3, [flight("20240601A", RMK_KOR="twice"), flight("20240601A", RMK_KOR="last", ETD="0930")]),
        page(3, 3, [flight("20240601A", RMK_KOR="same time")]), page(5, 2, [flight("20240601A", RMK_KOR="late page"), flight("odd id")]),
        page(6, 9, [], 500), page(7, 9, []),
    ]


def test_flight_board_keeps_the_newest_record(spark, tmp_path):
    pages = made_up_pages(spark)
    want = {"20240601A": ("last", None, 905, 930, 1, 3), "20240601B": ("only", None, 905, 905, 1, 1), "odd id": (None, None, 905, 905, 2, 2)}
    for order in (pages, pages[::-1]):
        run = tmp_path / str(order[0][0])
        source, board = str(run / "source"), str(run / "board")
        for k in range(0, len(order), 2):
            spark.createDataFrame(order[k : k + 2], schemas.FLIGHT_PAGES).write.mode("append").parquet(source)
            start_flight_board_stream(spark, source, board, str(run / "checkpoint"), max_files_per_trigger=1).awaitTermination()
        flight_board_batch(board)(spark.createDataFrame(order[:2], schemas.FLIGHT_PAGES), 0)  # a batch that comes again
        rows = read_flight_board(spark, board).withColumns({"first": F.hour("first_seen_at"), "latest": F.hour("updated_at")}).collect()
        got = {r.UFID: (r.RMK_KOR, r.IO, r.STD, r.ETD, r["first"], r.latest) for r in rows}
        assert got == want
    assert board_rows(spark.createDataFrame([], schemas.FLIGHT_PAGES)).count() == 0
