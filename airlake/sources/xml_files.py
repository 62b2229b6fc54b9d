"""XML pages kept as files, and read by element.

Usable pages are kept as they came, many to a file, inside one root element. Spark's
XML reader then goes from one element to the next, without the whole file in memory.
Elements in comments and CDATA are text and give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.sources.xml_pages import empty_to_null, is_counted_page, parse_xml

# One task puts a file together and one task reads it, so it holds about this many pages.
PAGES_PER_FILE = 500
# Declarations and comments before the root element; inside a file they would be errors.
PROLOG = r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<![^>]*>\s*)*"


def keep_pages(pages: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write the bodies of usable pages, in place of those of the same partitions."""
    most = F.max("count").alias("most")
    files = -(-(pages.groupBy(*partition_by).count().agg(most).first().most or 1) // PAGES_PER_FILE)
    usable = parse_xml(pages, fields=[], counts=True).filter(is_counted_page())
    bodies = F.array_join(F.collect_list(F.regexp_replace("body", PROLOG, "")), "\n")
    file = F.pmod(F.xxhash64("request_id"), F.lit(files)).alias("file")
    texts = usable.groupBy(*partition_by, file).agg(F.concat(F.lit("<pages>"), bodies, F.lit("</pages>")).alias("text")).drop("file")
    written = texts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
    written.partitionBy(*partition_by).text(folder)


def kept_items(spark: SparkSession, folder: str, fields: Sequence[str], partition_by: Sequence[str], tag: str = "item") -> DataFrame:
    """``fields`` of every element ``tag`` at any depth, as text, and the partition's columns.

    Empty and missing fields are null, and a repeated one keeps its last value.
    Names that differ in case alone count as one, unless ``spark.sql.caseSensitive`` is set.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*fields, *partition_by)])
    items = spark.read.schema(schema).option("rowTag", tag).option("ignoreSurroundingSpaces", "false").format("xml").load(folder)
    return items.select(*partition_by, *(empty_to_null(items[f]).alias(f) for f in fields))
