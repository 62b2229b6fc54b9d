"""Scans of the landed tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; no inference.

    Response tables are spread when their scan is under-parallelised.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    keys = SPREAD_KEYS.get(name)
    return spread(df, *keys) if keys else df


# Landed API responses (one body per row, parsed on the executors) and the
# column they are spread on when a scan comes out under-parallelised. Of the jobs
# over fact tables, only those that multiply their rows spread them.
SPREAD_KEYS = {
    "flight_pages": ("request_id",),
    "xml_pages": ("request_id",),
    "weather_pulls": ("request_id",),
    "parking_polls": ("request_id",),
}


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread rows over the cluster when the scan gives fewer partitions
    than there are cores (a small file of large bodies is one row group).

    Parsing a body costs far more than moving it, so a small input is worth
    one shuffle; a large input already has a partition per file split and is
    left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table, or give an empty one with the same columns.

    A missing path (first run) and a table without rows both read as empty,
    so callers never need a separate first-run branch.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
