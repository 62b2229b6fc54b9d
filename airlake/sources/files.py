"""Scans of landed files: headed CSV by date, folders of CSV, file patterns."""

from __future__ import annotations

import os
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.operators.merge import first_per_key
from airlake.sinks.files import CSV_TEXT_OPTIONS, mounted_folder, writer_tasks


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV under ``path`` with a declared schema; a leading BOM is accepted."""
    return spark.read.schema(schema).options(**CSV_TEXT_OPTIONS).csv(path)


def csv_folder_scan(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every ``.csv`` file below ``folder``, header skipped, fields by position."""
    return (
        spark.read.schema(schema)
        .options(**CSV_TEXT_OPTIONS)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )


def landed_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``file``, ``bytes`` and ``written_at`` of every file below ``folder`` whose name fits; no file is opened.

    Spark lists the files of a scan in the caller and plans a task for every few
    of them. In a mounted folder the tasks list them, each those of some subfolders.
    """
    place = mounted_folder(spark, folder)
    if place is None or not os.path.isdir(place):
        listed = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
        return listed.select(F.col("path").alias("file"), F.col("length").alias("bytes"), F.col("modificationTime").alias("written_at"))
    columns = pa.schema([("file", pa.string()), ("bytes", pa.int64()), ("written", pa.int64())])

    def files_at(path: str) -> Iterator[str]:
        name = os.path.basename(path)
        if name.startswith(".") or name.startswith("_") and "=" not in name:  # what Spark's readers pass over
            return
        if os.path.isdir(path):
            for below in os.listdir(path):
                yield from files_at(f"{path}/{below}")
        elif fnmatchcase(name, pattern):
            yield path

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = [(path, os.stat(path)) for path in files_at(f"{place}/{name}")]
                rows = [{"file": f"file:{path}", "bytes": s.st_size, "written": s.st_mtime_ns // 1_000_000} for path, s in found]
                yield pa.RecordBatch.from_pylist(rows, columns)

    names = spark.createDataFrame([(name,) for name in os.listdir(place)], "name string").repartition(writer_tasks(spark))
    listed = names.mapInArrow(describe, "file string, bytes long, written long")
    return listed.select("file", "bytes", F.timestamp_millis("written").alias("written_at"))


def read_files(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Headed CSV of the given files; ``file`` is the path each row came from."""
    if not files:
        return spark.createDataFrame([], T.StructType([*schema, T.StructField("file", T.StringType())]))
    return with_file_path(spark.read.schema(schema).options(**CSV_TEXT_OPTIONS).option("recursiveFileLookup", "true").csv(files))


def with_file_path(df: DataFrame) -> DataFrame:
    """Add ``file``, the path of the file each row came from."""
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return df.withColumn("file", F.url_decode(encoded))


def with_file_name(df: DataFrame) -> DataFrame:
    """Add ``file_name``, the name of the file each row came from."""
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def file_pattern_rows(df_with_file_name: DataFrame, regex: str, groups: dict[str, int]) -> DataFrame:
    """Rows of files whose name matches ``regex``, with the named groups as columns."""
    name = F.col("file_name")
    out = df_with_file_name.filter(name.rlike(regex))
    for col, idx in groups.items():
        out = out.withColumn(col, F.regexp_extract(name, regex, idx))
    return out


def first_file_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the first file (by name) of each key, e.g. per airport and hour."""
    first = first_per_key(df.select(*keys, "file_name").distinct(), keys, [F.col("file_name").asc()])
    return df.join(first, [*keys, "file_name"], "left_semi")
