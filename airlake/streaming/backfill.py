"""Catch-up of the daily flight ingest over pages as they arrive.

The flight status pages of a crawl arrive over time. Each micro-batch:

1. files its pages under ``(flight_date, region)`` in the page store;
2. re-evaluates only the region-days the batch touched that are not yet
   processed (a day can only become complete when pages of it arrive), by
   reading those partitions of the page store;
3. writes the raw flight rows of every newly complete day into that day's
   partition of the output (dynamic overwrite, so a replay rewrites the same
   rows), then records the day in the progress table.

A day whose crawls all failed stays unprocessed and is evaluated again when
a new crawl of it arrives. Stopping and restarting from the checkpoint
resumes with the next batch; the result equals a full run over all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake import schemas
from airlake.plans.flight_ingest import RAW_FLIGHT_COLUMNS, STAGE_SCHEMA, raw_flight_rows
from airlake.sources.json_pages import chosen_crawls, crawl_status
from airlake.streaming.common import (
    EPOCH,
    null_safe_anti_join,
    read_or_none,
    start_available_now,
    write_epoch,
    written_before,
)

DAY_KEYS = ["flight_date", "region"]
PAGE_STORE_SCHEMA = schemas.struct_type(*[(f.name, f.dataType) for f in schemas.FLIGHT_PAGES.fields], (EPOCH, schemas.L))
PROGRESS_SCHEMA = schemas.struct_type(("flight_date", schemas.S), ("region", schemas.S), (EPOCH, schemas.L))


def backfill_batch(page_store: str, output: str, progress: str):
    """The ``foreachBatch`` function of the catch-up stream."""

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_epoch(batch, page_store, DAY_KEYS, epoch)
        touched = batch.select(*DAY_KEYS).distinct()
        done = read_or_none(spark, progress, PROGRESS_SCHEMA)
        if done is not None:
            touched = null_safe_anti_join(touched, done.filter(F.col(EPOCH) < epoch), DAY_KEYS)
        days = [tuple(r) for r in touched.collect()]
        if not days:
            return
        dates = list({date for date, _ in days})
        store = written_before(spark, page_store, PAGE_STORE_SCHEMA, "flight_date", dates, epoch + 1)
        pages = store.join(spark.createDataFrame(days, "flight_date string, region string"), DAY_KEYS, "left_semi").drop(EPOCH)
        status = crawl_status(pages).persist()
        try:
            finished = chosen_crawls(status).select(*DAY_KEYS)
            (
                raw_flight_rows(pages, status)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("request_day", "request_region")
                .parquet(output)
            )
            write_epoch(finished, progress, [], epoch)
        finally:
            status.unpersist()

    return run


def start_backfill(
    spark, pages_dir: str, page_store: str, output: str, progress: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    return start_available_now(
        spark, pages_dir, schemas.FLIGHT_PAGES, checkpoint,
        backfill_batch(page_store, output, progress), max_files_per_trigger,
    )


def read_backfill_output(spark, output: str) -> DataFrame:
    t = read_or_none(spark, output, STAGE_SCHEMA)
    return t.select(*RAW_FLIGHT_COLUMNS) if t is not None else spark.createDataFrame([], schemas.RAW_FLIGHTS)
