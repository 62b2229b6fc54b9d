"""Writers for landing CSV, stage Parquet, snapshots and tables.

All writers overwrite by partition (dynamic partition overwrite), so a rerun
of a day or an hour replaces exactly its own files and a retried task never
duplicates rows.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: no trimming, quoted multi-line values.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
}


def writer_tasks(spark: SparkSession) -> int:
    """Tasks for a write that must keep one file per partition value.

    An explicit count keeps adaptive execution from coalescing the shuffle
    into a single task, which would then create every file by itself.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def land_csv(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Headed UTF-8 CSV, exactly one file per partition value.

    Rows are shuffled on the partition columns first, so each partition folder
    is written by a single task; reruns replace only the partitions they hold.
    """
    cols = list(partition_by)
    (
        df.repartition(writer_tasks(df.sparkSession), *[F.col(c) for c in cols])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_TEXT_OPTIONS)
        .partitionBy(*cols)
        .csv(path)
    )


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that ``path`` names in the machines' own file system; null if it lies in another store."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def land_small_csv(df: DataFrame, path: str, group: str, name: str) -> None:
    """Headed CSV, one file for every value of ``name``, for very many files of a few rows each.

    Files lie in one folder per ``group``, since listing costs far more per folder
    than per file; both are text and never null, and a name has one group.
    Reruns replace only the files they hold. In a mounted folder Spark's writer
    starts a process for every file and folder that it makes, to set its permissions.
    There the tasks write the text of the files themselves, each under a passing
    name first, so that readers see whole files only. Other stores get a folder per name.
    """
    folder = mounted_folder(df.sparkSession, path)
    if folder is None:
        return land_csv(df, path, [group, name])
    columns = [c for c in df.columns if c not in (group, name)]
    header = ",".join(columns)
    line = F.to_csv(F.struct(*columns), {k: v for k, v in CSV_TEXT_OPTIONS.items() if k != "header"})
    rows = df.select(group, name, line.alias("line")).repartition(writer_tasks(df.sparkSession), group, name)
    texts = rows.groupBy(group, name).agg(F.array_join(F.collect_list("line"), "\n").alias("text"))
    # Signs that paths or encoded names give a meaning.
    escaped = re.compile(r"""[\x01-\x1f"#%'*+/:=?\\\x7f{}\[\]^]""")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, value, text in zip(*(column.to_pylist() for column in batch.columns)):
                part, value = (escaped.sub(lambda sign: f"%{ord(sign[0]):02X}", v) for v in (part, value))
                place = f"{folder}/{group}={part}"
                os.makedirs(place, exist_ok=True)
                passing = f"{place}/.{uuid.uuid4().hex}"
                with open(passing, "w", encoding="utf-8", newline="") as file:
                    file.write(f"{header}\n{text}\n")
                os.replace(passing, f"{place}/{name}={value}.csv")
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    os.makedirs(folder, exist_ok=True)
    texts.mapInArrow(write, "files long").agg(F.sum("files")).collect()


def name_in_path(file: Column, name: str) -> Column:
    """The value of ``name`` that a file of :func:`land_small_csv` was written for."""
    value = F.regexp_extract(file, rf"/{name}=([^/]*?)(?:\.csv|/[^/]*)$", 1)
    return F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def read_landed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read landed CSV back with its declared schema (BOM-tolerant)."""
    return spark.read.schema(schema).options(**CSV_TEXT_OPTIONS).csv(path)


def write_parquet_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], one_file_per_partition: bool = False
) -> None:
    """Parquet dataset partitioned by ``partition_by``; reruns replace partitions."""
    cols = list(partition_by)
    if one_file_per_partition:
        df = df.repartition(writer_tasks(df.sparkSession), *[F.col(c) for c in cols])
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def stage_run(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Write one run's rows to its stage, in place of the run before, and read them back.

    Publishing from the stage then touches the partitions of this run only.
    A partition gets few files; Spark splits one that is too large for a task.
    """
    cols = list(partition_by)
    schema = T.StructType([*(f for f in df.schema.fields if f.name not in cols), *(df.schema[c] for c in cols)])
    df = df.hint("rebalance", *[F.col(c) for c in cols])
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Add rows to a table, replacing nothing, and read the table back."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, snapshots_path: str, snapshot_dt: str) -> str:
    """Dated Parquet copy under ``snapshot_dt=<date>``; returns its folder."""
    out = f"{snapshots_path}/snapshot_dt={snapshot_dt}"
    df.write.mode("overwrite").parquet(out)
    return out


def write_snapshot_tables(
    rows: DataFrame, tables: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]], schema: T.StructType, snapshots_path: str, snapshot_dt: str
) -> str:
    """:func:`write_snapshot` of the Arrow tables that ``tables`` makes of each partition of ``rows``.

    Spark's writer takes one value at a time. In a mounted folder the tasks write
    whole tables instead, one file each, under a passing name first. Other stores
    get the tables through Spark's writer.
    """
    spark = rows.sparkSession
    out = f"{snapshots_path}/snapshot_dt={snapshot_dt}"
    folder = mounted_folder(spark, out)
    if folder is None:
        def plain(table: pa.Table) -> pa.Table:
            types = {f.name: f.type.value_type if pa.types.is_dictionary(f.type) else f.type for f in table.schema}
            return table.cast(pa.schema(types))

        made = rows.mapInArrow(lambda batches: (b for t in tables(batches) for b in plain(t).to_batches()), schema)
        return write_snapshot(made, snapshots_path, snapshot_dt)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing, writer = f"{folder}/.{uuid.uuid4().hex}", None
        for table in tables(batches):
            writer = writer or pq.ParquetWriter(passing, table.schema, store_schema=False)
            writer.write_table(table, row_group_size=table.num_rows)
        if writer:
            writer.close()
            # A task that runs twice puts the same rows in place.
            os.replace(passing, f"{folder}/part-{TaskContext.get().partitionId():05d}.parquet")
        yield pa.RecordBatch.from_pydict({"files": [int(writer is not None)]})

    # Spark empties the folder and leaves a file without rows, so that an empty snapshot has its columns.
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.createDataFrame([], schema).write.mode("overwrite").options(**unmarked).parquet(out)
    rows.mapInArrow(write, "files long").agg(F.sum("files")).collect()
    with open(f"{folder}/_SUCCESS", "x"):
        pass
    return out
