"""Continuous parking ingest: each landed poll parsed and appended once.

Every micro-batch parses its polls, keeps per snapshot (airport, lot,
snapshot time) the copy from the earliest poll, drops snapshots already
written by earlier batches and appends the rest to the raw table of the
airport, partitioned by Korean event date. Nothing is dropped for being
late: a stale snapshot is looked up in its own event-date partition, so the
lookup only reads the days the batch touches. Unusable polls are written to
the quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake import schemas
from airlake.functions.parking import snapshot_wall_clock
from airlake.plans.parking_ingest import AIRPORT_CODES, SNAPSHOT_KEYS, earliest_snapshots
from airlake.plans.quarantine import xml_problems
from airlake.sources.parking import LOT_COLUMNS, parking_lots
from airlake.streaming.common import (
    EPOCH,
    null_safe_anti_join,
    read_or_none,
    start_available_now,
    write_epoch,
    written_before,
)

TABLE_SCHEMA = schemas.struct_type(
    *[(f.name, f.dataType) for f in schemas.PARKING_LOT.fields], ("dt", schemas.S), (EPOCH, schemas.L)
)


def airport_table(tables_root: str, code: str) -> str:
    return f"{tables_root}/parking_data_{code.lower()}"


def parking_batch(tables_root: str, quarantine_path: str, then: Callable[[list[str | None]], None] | None = None):
    """The ``foreachBatch`` function of the parking stream.

    ``then`` is called after each batch with the days whose tables it may have changed.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_epoch(xml_problems(batch, "parking_polls"), quarantine_path, [], epoch)
        snaps = earliest_snapshots(parking_lots(batch)).withColumn(
            "dt", F.date_format(snapshot_wall_clock("datetm"), "yyyy-MM-dd")
        )
        snaps = snaps.select(*LOT_COLUMNS, "airport_code", "dt").persist()
        try:
            days = [r[0] for r in snaps.select("dt").distinct().collect()]
            if not days:
                return
            seen = None
            for code in AIRPORT_CODES:
                old = written_before(spark, airport_table(tables_root, code), TABLE_SCHEMA, "dt", days, epoch)
                if old is not None:
                    old = old.select(*SNAPSHOT_KEYS)
                    seen = old if seen is None else seen.unionByName(old)
            fresh = snaps if seen is None else null_safe_anti_join(snaps, seen, SNAPSHOT_KEYS)
            fresh = fresh.persist()
            for code in AIRPORT_CODES:
                rows = fresh.filter(F.col("airport_code") == code).select(*LOT_COLUMNS, "dt")
                write_epoch(rows, airport_table(tables_root, code), ["dt"], epoch)
            fresh.unpersist()
            if then:
                then(days)
        finally:
            snaps.unpersist()

    return run


def start_parking_stream(
    spark, polls_dir: str, tables_root: str, quarantine_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    return start_available_now(
        spark, polls_dir, schemas.PARKING_POLLS, checkpoint,
        parking_batch(tables_root, quarantine_path), max_files_per_trigger,
    )


def read_parking_tables(spark, tables_root: str, days: Sequence[str] | None = None) -> DataFrame:
    """The raw parking tables of all airports: lot columns only; on request only some days."""
    out = None
    for code in AIRPORT_CODES:
        t = read_or_none(spark, airport_table(tables_root, code), TABLE_SCHEMA, None if days is None else "dt", days or ())
        if t is None:
            continue
        t = t.select(*LOT_COLUMNS)
        out = t if out is None else out.unionByName(t)
    return out if out is not None else spark.createDataFrame([], schemas.PARKING_LOT)
