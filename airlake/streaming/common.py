"""Shared pieces of the micro-batch ingest streams.

Each stream is a Structured Streaming query over a folder of landed files
with ``foreachBatch``. Exactly-once output comes from two rules:

* every batch writes into its own ``epoch=<batch id>`` partitions with
  dynamic partition overwrite, so a batch replayed after a failure replaces
  what its first attempt wrote instead of adding to it;
* duplicates across batches are found by an anti-join against the rows
  already written, listed and read only in the partitions the batch touches
  and only from earlier epochs (never the epoch being replayed).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_or_none(
    spark: SparkSession, path: str, schema: T.StructType, partition_col: str | None = None, values: Sequence = ()
) -> DataFrame | None:
    """The table at ``path``, or None if there is none.

    With ``partition_col`` only the folders of the given values are listed
    and read, however many others the table has.
    """
    reader = spark.read.schema(schema)
    try:
        if partition_col is None:
            return reader.parquet(path)
        # Characters that a folder name may hold in escaped form match anything here; the filter is exact.
        names = {NULL_PARTITION if v is None else re.sub(r"[^A-Za-z0-9_-]", "*", str(v)) for v in values}
        found = reader.option("basePath", path).parquet(f"{path}/{partition_col}={{{','.join(sorted(names))}}}")
        return found.filter(partition_filter(partition_col, values))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def partition_filter(col: str, values: Sequence) -> Column:
    """``col`` in ``values``, with a null value matching null partitions."""
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(*present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def null_safe_anti_join(rows: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``seen``; null key parts compare equal."""
    s = seen.select(*[F.col(k).alias(f"_seen_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys]
    return rows.join(s, cond, "left_anti")


def written_before(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_col: str,
    values: Sequence,
    epoch: int,
) -> DataFrame | None:
    """Rows already written to ``path`` in the given partitions by earlier epochs."""
    df = read_or_none(spark, path, schema, partition_col, values)
    return None if df is None else df.filter(F.col(EPOCH) < epoch)


def write_epoch(df: DataFrame, path: str, partition_by: Sequence[str], epoch: int) -> None:
    """Write a batch into its own epoch partitions (a replay overwrites them).

    Rows are gathered by partition first, so a partition gets few files;
    Spark splits a partition that is too large for one task.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, EPOCH)
        .parquet(path)
    )


def start_available_now(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint: str,
    batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Process every file landed so far, in arrival order, then stop.

    Restarting with the same checkpoint resumes after the last committed
    batch; files landed in the meantime form the next batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()
