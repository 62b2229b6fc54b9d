"""Tables divided into buckets by their join keys, so that joins on these keys move no rows.

Spark finds buckets through the session's catalog, so a later session can use a
table where the catalog is a lasting one. Each write makes a folder of its own,
and the table is moved to it at the end: a reader during a write, or after one
that stopped, sees the rows of before. Folders of older writes stay until whoever
runs the storage deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def layout(spark: SparkSession, table: str) -> tuple:
    """Columns and buckets of a table."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    return spark.table(table).schema.simpleString(), facts.get("Num Buckets"), facts.get("Bucket Columns")


def write_bucketed(df: DataFrame, table: str, folder: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Put ``df`` in place of the rows of ``table``, one file per bucket, and return the table.

    Rows with a null key are left out, as they join nothing and would all share a bucket.
    Tables that are to be joined need equal ``keys`` and ``buckets``; a table keeps both, and its columns.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    path, written = f"{folder}/{run}", f"{table}_{run}"
    rows = df.dropna(subset=list(keys)).repartition(buckets, *(F.col(k) for k in keys))
    rows.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(written)
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {written} RENAME TO {table}")
        return spark.table(table)
    if layout(spark, table) != layout(spark, written):
        raise ValueError(f"{table} has other columns or buckets; choose another name")
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
    spark.sql(f"DROP TABLE {written}")  # the name only: files of a table with a path of its own stay
    spark.catalog.refreshTable(table)
    return spark.table(table)
