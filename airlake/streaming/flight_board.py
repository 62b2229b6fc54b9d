"""Live flight board: the newest known record of every flight.

Each micro-batch of status pages is reduced to one record per flight and merged
into the board, which rewrites only the days whose flights changed. The board keeps
the order of each record's page, so a page that arrives late never undoes a
newer one, and a batch that is processed again after a stop changes nothing.
Readers see the board as it was before or after a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake import schemas
from airlake.plans.flight_ingest import FIELDS, typed_fields
from airlake.plans.routes import flight_id_bucket
from airlake.sinks.buckets import merge_into_buckets, read_buckets
from airlake.sources.json_pages import page_records
from airlake.streaming.common import start_available_now

RECORD = [f for f in schemas.RAW_FLIGHTS.fields if f.name in FIELDS]
COLUMNS = ["UFID", *(f.name for f in RECORD if f.name != "UFID"), "first_seen_at", "updated_at"]
# The last two order records of pages fetched at the same time.
BOARD_SCHEMA = schemas.struct_type(
    *[(f.name, f.dataType) for f in RECORD], ("first_seen_at", schemas.TS), ("updated_at", schemas.TS), ("request_id", schemas.L), ("rec_index", schemas.L)
)


def newest_records(rows: DataFrame) -> DataFrame:
    """One row per flight id: its newest record whole, and when the flight was first seen.

    Partial aggregation keeps one row per flight and task before the shuffle.
    """
    rest = F.struct(*[c for c in BOARD_SCHEMA.fieldNames() if c not in ("UFID", "first_seen_at")])
    newest = F.max_by(rest, F.struct("updated_at", "request_id", "rec_index"))
    out = rows.groupBy("UFID").agg(newest.alias("newest"), F.min("first_seen_at").alias("first_seen_at"))
    return out.select("UFID", "newest.*", "first_seen_at").select(*BOARD_SCHEMA.fieldNames())


def board_rows(pages: DataFrame) -> DataFrame:
    """The newest record of every flight that good pages hold; records without a flight id are left out."""
    records = page_records(pages, keep=["fetched_at"]).filter("UFID != ''")
    seen = [F.col("fetched_at").alias("first_seen_at"), F.col("fetched_at").alias("updated_at")]
    return newest_records(records.select(*typed_fields(), *seen, "request_id", "rec_index"))


def flight_board_batch(board: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the board."""

    def run(batch: DataFrame, epoch: int) -> None:
        new = board_rows(batch).persist()
        try:
            merge_into_buckets(new, board, flight_id_bucket(), lambda rows, existing: newest_records(rows.unionByName(existing)))
        finally:
            new.unpersist()

    return run


def start_flight_board_stream(spark: SparkSession, pages_dir: str, board: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring the board up to date with all pages that have landed, then stop."""
    return start_available_now(spark, pages_dir, schemas.FLIGHT_PAGES, checkpoint, flight_board_batch(board), max_files_per_trigger)


def read_flight_board(spark: SparkSession, board: str) -> DataFrame:
    """The board as it is now."""
    return read_buckets(spark, board, BOARD_SCHEMA).select(*COLUMNS)
