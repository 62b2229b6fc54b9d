"""XML pages read by element from files give what the parser of whole bodies gives."""

from __future__ import annotations

from collections import Counter

import pytest

from airlake.plans import schedules as S
from airlake.sources.tables import read_table
from airlake.sources.xml_files import keep_pages, kept_items
from airlake.sources.xml_pages import feed_items


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_kept_schedule(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = S.domestic_schedule(read_table(spark, data, "xml_pages"))
    got = S.kept_schedule_job(spark, data)
    assert got.columns == want.columns and Counter(got.collect()) == Counter(want.collect()) and want.count()


def test_comments_cdata_and_broken_pages(spark, tmp_path):
    """Made-up pages: text that looks like an item, odd spacing, repeated and empty fields, and pages to leave out."""
    page = "<response><body><items>{}</items></body></response>".format
    bodies = [
        '<?xml version="1.0"?><!-- first -->' + page("<item><a> 1 </a><b><![CDATA[<item><a>x</a></item>]]></b></item><!-- <item><a>no</a></item> --><item/>"),
        page('\n<item id="4">\n<a>4 &amp; 5</a><a>6</a><b></b></item>\n') + "<!-- <item/> -->",
        page("<item><a>cut off</a>")[:-20], "<response><item><a>no body</a></item></response>", "", None,
    ]
    pages = spark.createDataFrame([(i, "x", "2024", 200, b) for i, b in enumerate(bodies)] + [(9, "x", "2024", 500, page("<item><a>error</a></item>"))],
                                  "request_id int, feed string, sch_date string, http_status int, body string")
    for _ in range(2):  # keeping pages again replaces them
        keep_pages(pages, f"{tmp_path}/pages", ["feed"])
    got = kept_items(spark, f"{tmp_path}/pages", ["a", "b"], ["feed"]).collect()
    assert Counter(map(tuple, got)) == Counter([("x", " 1 ", "<item><a>x</a></item>"), ("x", None, None), ("x", "6", None)])
    filled = [r for r in got if r.a]
    assert Counter(filled) == Counter(r for r in feed_items(pages, ["a", "b"], ["feed"]).collect() if r.a)
