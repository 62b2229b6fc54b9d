"""Keyed tables in which a merge rewrites only what changed.

The rows are divided into buckets, such as the day that a key begins with. Each
bucket is a folder of files that never change. A small index lists the current
folder of every bucket with a digest of its rows. A merge reads the buckets that
the new rows fall in, writes those whose rows differ to new folders, and then
replaces the index, a table of versions: readers see all changes at once, or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.sinks.versions import read_current, write_version

INDEX = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("folder", T.StringType()), T.StructField("digest", T.StringType())])


def _index(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, f"{table_path}/index", INDEX)


def _read_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All rows of the table, or an empty one before the first merge."""
    return _read_folders(spark, [r.folder for r in _index(spark, table_path).collect()], schema)


def _digest(columns: list[str]) -> Column:
    """A value that depends on a bucket's rows, but not on their order."""
    # Hashes pass over nulls, so where the nulls are counts too.
    row = F.xxhash64(*[v for c in columns for v in (F.col(c), F.col(c).isNull())])
    return F.concat_ws(":", F.count("*"), F.sum(row.cast("decimal(20,0)")))


def merge_into_buckets(new: DataFrame, table_path: str, bucket: Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
    """Put ``merge(new, existing)`` in place of the buckets that ``new`` falls in; the buckets that changed.

    ``bucket`` is text made of key columns and is never null. The existing rows
    given to ``merge`` are those of the same buckets. The names of the buckets
    in ``new`` pass through the caller, no rows do.
    """
    spark, index = new.sparkSession, {r.bucket: r for r in _index(new.sparkSession, table_path).collect()}
    touched = [r[0] for r in new.select(bucket).distinct().collect()]
    existing = _read_folders(spark, [index[b].folder for b in touched if b in index], new.schema)
    merged = merge(new, existing).select(*new.columns, bucket.alias("bucket")).persist()
    try:
        digests = {r.bucket: r.digest for r in merged.groupBy("bucket").agg(_digest(new.columns).alias("digest")).collect()}
        changed = sorted(b for b, digest in digests.items() if b not in index or index[b].digest != digest)
        if changed:
            folder = f"{table_path}/data/{uuid.uuid4().hex}"
            # Folders are numbered, so that a bucket's name may hold any sign.
            place = F.array_position(F.array(*map(F.lit, changed)), F.col("bucket"))
            rows = merged.filter(F.col("bucket").isin(changed)).select(*new.columns, place.alias("place"))
            rows.hint("rebalance", F.col("place")).write.partitionBy("place").parquet(folder)
            kept = [(r.bucket, r.folder, r.digest) for r in index.values() if r.bucket not in changed]
            moved = [(b, f"{folder}/place={k}", digests[b]) for k, b in enumerate(changed, 1)]
            write_version(spark.createDataFrame(kept + moved, INDEX).coalesce(1), f"{table_path}/index")
        return changed
    finally:
        merged.unpersist()
