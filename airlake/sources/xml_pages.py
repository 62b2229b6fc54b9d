"""XML API responses (``response/body/items/item``) as tables.

Parsing runs on the executors with Spark's built-in ``from_xml``:

* the corrupt-record column (last in the schema) flags truncated or
  otherwise malformed XML, so bad pages are reported rather than failing;
* surrounding white space is kept, so padded text stays padded;
* an element that is empty reads as ``''`` and is turned into null;
* a tag repeated inside one item keeps its last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}


def _item_ddl(fields: Sequence[str] | None) -> str:
    if fields is None:
        return "MAP<STRING, STRING>"
    return "STRUCT<" + ", ".join(f"`{f}`: STRING" for f in fields) + ">"


def body_ddl(fields: Sequence[str] | None = None, counts: bool = False) -> str:
    """Schema of the root element: body/items/item (+ page counts).

    ``fields=None`` reads each item as a map of all its children. The corrupt
    record column has to come last for ``from_xml`` to fill the others.
    """
    body = []
    if fields is None or len(fields) > 0:
        body.append(f"items: STRUCT<item: ARRAY<{_item_ddl(fields)}>>")
    if counts:
        body += ["numOfRows: STRING", "totalCount: STRING"]
    if not body:
        return f"{CORRUPT} STRING"
    return f"body STRUCT<{', '.join(body)}>, {CORRUPT} STRING"


def parse_xml(df: DataFrame, fields: Sequence[str] | None = None, counts: bool = False,
              column: str = "body", into: str = "_xml") -> DataFrame:
    """Add ``into``, the parsed document; null if anything but comments follows the root element."""
    parsed = F.from_xml(F.col(column), body_ddl(fields, counts), XML_OPTIONS)
    return df.withColumn(into, F.when(ends_with_root(F.col(column)), parsed))


def ends_with_root(body: Column) -> Column:
    """Whether only comments and white space follow the last closing tag of the root's name.

    The parser stops at the end of the root element and does not see more.
    """
    root = F.regexp_extract(body, r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<![^>]*>\s*)*<([^\s/>]+)", 1)
    tail = F.call_function("substring_index", body, F.concat(F.lit("</"), root), F.lit(-1))
    return (tail == body) | tail.rlike(r"(?s)^\s*>(?:\s|<!--.*?-->|<\?.*?\?>)*$")


def is_malformed(into: str = "_xml") -> Column:
    x = F.col(into)
    return x.isNull() | x[CORRUPT].isNotNull()


def has_body(into: str = "_xml") -> Column:
    return ~is_malformed(into) & F.col(f"{into}.body").isNotNull()


def is_counted_page(into: str = "_xml") -> Column:
    """HTTP 200, well-formed, with a response/body element."""
    return (F.col("http_status") == 200) & has_body(into)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def xml_items(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per body/items/item of every well-formed HTTP 200 page, with the page's columns ``keep``.

    ``fields`` maps each child tag to its text (white space kept; empty
    elements null; a repeated tag keeps its last value).
    """
    p = parse_xml(pages).filter((F.col("http_status") == 200) & ~is_malformed())
    items = p.select(
        "request_id", "feed", *keep, F.posexplode("_xml.body.items.item").alias("item_index", "item")
    )
    return items.select(
        "request_id", "feed", *keep, F.col("item_index").cast("long").alias("item_index"),
        F.transform_values("item", lambda k, v: empty_to_null(v)).alias("fields"),
    )


def feed_items(pages: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Items of counted pages: ``keep`` page columns plus ``fields``.

    Items are read as maps, because their keys keep the case of child names.
    """
    p = parse_xml(pages).filter(is_counted_page())
    items = p.select(*keep, F.explode("_xml.body.items.item").alias("item"))
    return items.select(*keep, *[empty_to_null(F.col("item")[f]).alias(f) for f in fields])


def page_counts(pages: DataFrame) -> DataFrame:
    """Per page: totalCount and numOfRows as integers (null if not integers)."""
    p = parse_xml(pages, fields=[], counts=True)
    return p.select(
        "*",
        F.col("_xml.body.totalCount").try_cast("long").alias("total_count"),
        F.col("_xml.body.numOfRows").try_cast("long").alias("num_rows"),
    ).drop("_xml")


def page_plan(pages: DataFrame) -> DataFrame:
    """Further page requests implied by each first page's total and page size.

    For each (feed, region, sch_date), the latest page-1 response with HTTP
    200 and integer counts (page size above 0) lists pages 2..ceil(total /
    size); a total of at most one page lists nothing.
    """
    from airlake.operators.merge import first_per_key

    first = page_counts(pages.filter(F.col("page_no") == 1)).filter(
        (F.col("http_status") == 200) & F.col("total_count").isNotNull()
        & F.col("num_rows").isNotNull() & (F.col("num_rows") > 0)
    )
    latest = first_per_key(
        first, ["feed", "region", "sch_date"],
        [F.col("fetched_at").desc(), F.col("request_id").desc()],
    )
    n_pages = F.ceil(F.col("total_count") / F.col("num_rows")).cast("long")
    return latest.filter(n_pages >= 2).select(
        "feed", "region", "sch_date",
        F.explode(F.sequence(F.lit(2).cast("long"), n_pages)).alias("page_no"),
    )


def xml_fragments(body: Column, tag: str) -> Column:
    """Every ``<tag/>`` and ``<tag>...</tag>`` element of a body, at any depth and over any lines, as XML text."""
    attributes = r"""(?:\s(?:[^>"']|"[^"]*"|'[^']*')*?)?"""
    return F.regexp_extract_all(body, F.lit(rf"(?s)(<{tag}{attributes}/>|<{tag}{attributes}>.*?</{tag}\s*>)"), 1)


def without_comments(body: Column) -> Column:
    """XML text with comments and instructions left out and CDATA spelled as ordinary text.

    Tags inside any of these are text and no elements.
    """
    def spelled(part: Column) -> Column:
        text = F.substring(part, F.lit(10), F.length(part) - 12)
        for sign, reference in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(sign), F.lit(reference))
        hidden = part.startswith("<!--") | part.startswith("<?")
        return F.when(hidden, "").when(part.startswith("<![CDATA["), text).otherwise(part)

    parts = F.regexp_extract_all(body, F.lit(r"(?s)(<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|[^<]+|<)"), 1)
    return F.when(F.contains(body, F.lit("<!")), F.array_join(F.transform(parts, spelled), "")).otherwise(body)


def items_at_any_depth(pages: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``fields`` of the ``item`` elements found anywhere in well-formed HTTP 200 bodies."""
    ok = parse_xml(pages, fields=[]).filter((F.col("http_status") == 200) & ~is_malformed())
    frags = ok.select(*keep, F.explode(xml_fragments(without_comments(F.col("body")), "item")).alias("_frag"))
    ddl = f"item MAP<STRING, STRING>, {CORRUPT} STRING"
    parsed = frags.withColumn("_it", F.from_xml(F.concat(F.lit("<r>"), "_frag", F.lit("</r>")), ddl, XML_OPTIONS))
    return parsed.select(*keep, *[empty_to_null(F.col("_it.item")[f]).alias(f) for f in fields])
