"""Merging the small files of a stream's closed partitions while the stream and its readers go on.

A stream adds a few files to a partition with every batch. Once a partition is
closed, its rows are copied to one set of files, and an index names this set and
the last batch in it. The index is a table of versions, so it changes at once: a run
that stops before that leaves files that nobody reads. Rows that arrive later are
read from the stream's own files until the partition is compacted again. The
stream's files stay where they are, since its next batches look up their keys there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.sinks.versions import read_current, write_version
from airlake.streaming.common import EPOCH, read_or_none

INDEX = T.StructType([T.StructField("part", T.StringType()), T.StructField("folder", T.StringType()), T.StructField("through", T.LongType())])


def _index(spark: SparkSession, compacted: str) -> dict[str, T.Row]:
    return {r.part: r for r in read_current(spark, f"{compacted}/index", INDEX).collect()}


def _newer_rows(stream: DataFrame, partition_col: str, index: dict[str, T.Row]) -> DataFrame:
    """Rows of batches that the compacted files don't hold; the filter keeps Spark from opening the others' files."""
    if not index:
        return stream
    through = F.create_map(*(F.lit(v) for r in index.values() for v in (r.part, r.through)))
    return stream.filter(F.col(EPOCH) > F.coalesce(F.try_element_at(through, F.col(partition_col)), F.lit(-1)))


def compact_closed(spark: SparkSession, table: str, compacted: str, schema: T.StructType, partition_col: str, closed_before: str, through: int) -> list[str]:
    """Compact the partitions below ``closed_before`` that gained rows since the last time, and return them.

    ``through`` is the last batch that the stream has finished. ``schema`` ends
    with the partition column, which is text, and the batch number.
    """
    stream, index = read_or_none(spark, table, schema), _index(spark, compacted)
    if stream is None:
        return []
    closed = stream.filter((F.col(partition_col) < closed_before) & (F.col(EPOCH) <= through))
    parts = sorted(r[0] for r in _newer_rows(closed, partition_col, index).select(partition_col).distinct().collect())
    if parts:
        folder, columns = f"{compacted}/data/{uuid.uuid4().hex}", [c for c in schema.fieldNames() if c != EPOCH]
        rows = closed.filter(F.col(partition_col).isin(parts)).select(*columns)
        rows.hint("rebalance", F.col(partition_col)).write.partitionBy(partition_col).parquet(folder)
        kept = [tuple(r) for part, r in index.items() if part not in parts]
        write_version(spark.createDataFrame(kept + [(p, folder, through) for p in parts], INDEX).coalesce(1), f"{compacted}/index")
    return parts


def read_compacted(spark: SparkSession, table: str, compacted: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """Every row of the stream's table once, from compacted files where there are any."""
    index, columns = _index(spark, compacted), [f for f in schema if f.name != EPOCH]
    stream = read_or_none(spark, table, schema)
    out = spark.createDataFrame([], T.StructType(columns)) if stream is None else _newer_rows(stream, partition_col, index).drop(EPOCH)
    folders: dict[str, list[str]] = {}
    for row in index.values():
        folders.setdefault(row.folder, []).append(row.part)
    for folder, parts in folders.items():
        found = read_or_none(spark, folder, T.StructType(columns), partition_col, parts)
        out = out.unionByName(found)
    return out
