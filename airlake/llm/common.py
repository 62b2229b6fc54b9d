"""What the training-data operations share: table scans, ordering, Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.warehouse import shared_root

# A word is a run of characters other than the ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run below the folder that the whole cluster shares."""
    return f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` in ascending id order over range partitions.

    Rows of one id are ordered by text, and may lie in neighbouring
    partitions, so a repeated id doesn't fill one task.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose texts hold about ``most_bytes`` at most.

    A single longer text forms a run of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        first = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most_bytes:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += int(size)
        if first < batch.num_rows:
            yield batch.slice(first)
