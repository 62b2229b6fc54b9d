"""Tables that are replaced as a whole, without a moment at which readers find none or half of one.

Each write makes a folder of its own, ``version_<number>``, and touches no older
one. Spark marks a write as complete with its last file, so that this one file
switches the table: the newest marked folder is the table. A reader that has
begun keeps its version, and a run that stops half-way leaves an unmarked folder
that nobody reads.

Old versions stay until whoever runs the storage deletes them;
``spare_versions`` lists those that may go.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airlake.sinks.files import mounted_folder

FOLDER = "version_"
MARK = "_SUCCESS"


def _folders(spark: SparkSession, table_path: str, below: str = "") -> dict[int, str]:
    """Version folders by number; with ``below``, those that hold this file."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table_path).getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    for status in files.globStatus(path(f"{table_path}/{FOLDER}*{below}")) or []:
        folder = status.getPath().getParent() if below else status.getPath()
        found[int(folder.getName().removeprefix(FOLDER))] = folder.toString()
    return found


def complete_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of all complete versions, oldest first."""
    return [folder for _, folder in sorted(_folders(spark, table_path, f"/{MARK}").items())]


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The folder that holds the table now; null before the first complete write."""
    return next(reversed(complete_versions(spark, table_path)), None)


def spare_versions(spark: SparkSession, table_path: str, keep: int = 2) -> list[str]:
    """Complete versions but the newest ``keep``; a running query may still read the last but one."""
    return complete_versions(spark, table_path)[: -keep or None]


def read_current(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The table as it is now, or an empty one with the same columns before the first write."""
    folder = current_version(spark, table_path)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def write_version(df: DataFrame, table_path: str, written: str | None = None) -> DataFrame:
    """Replace the table by ``df``, which may read the table itself, and return the new one.

    ``written`` names a folder of Parquet files that hold just these rows, such as a
    snapshot. Reading and writing every row again costs as much as making the files
    did, so in a mounted folder the tasks copy them as they are.

    Of two writers that begin at once one fails, because a version's folder must be new.
    """
    spark = df.sparkSession
    number = max(_folders(spark, table_path), default=0) + 1
    folder = f"{table_path}/{FOLDER}{number:06d}"
    source, target = (mounted_folder(spark, path) if written else None for path in (written, folder))
    if source and target:
        _copy_files(spark, source, target)
    else:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _copy_files(spark: SparkSession, source: str, target: str) -> None:
    """Copy the Parquet files of one mounted folder into a new one, and mark that as complete."""
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                # A task that runs twice puts the same whole file in place.
                passing = f"{target}/.{uuid.uuid4().hex}"
                shutil.copyfile(f"{source}/{name}", passing)
                os.replace(passing, f"{target}/{name}")
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    names = [(name,) for name in os.listdir(source) if name.endswith(".parquet")]
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.mkdir(target)
    spark.createDataFrame(names, "name string").repartition(max(len(names), 1)).mapInArrow(copy, "files long").collect()
    with open(f"{target}/{MARK}", "x"):
        pass
