"""Compaction of closed stream partitions, with stops and late rows."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.streaming import compaction as CP
from airlake.streaming.common import EPOCH, write_epoch

SCHEMA = schemas.struct_type(("v", schemas.L), ("hour", schemas.S), (EPOCH, schemas.L))


def test_each_row_is_read_once_at_every_step(spark, tmp_path, monkeypatch):
    table, compacted = str(tmp_path / "table"), str(tmp_path / "compacted")
    batch = lambda epoch, *rows: write_epoch(spark.createDataFrame(list(rows), "v long, hour string"), table, ["hour"], epoch)
    read = lambda: sorted(tuple(r) for r in CP.read_compacted(spark, table, compacted, SCHEMA, "hour").collect())
    compact = lambda before, through: CP.compact_closed(spark, table, compacted, SCHEMA, "hour", before, through)
    assert read() == [] and compact("99", 9) == []
    want = []
    for epoch in range(4):
        rows = [(epoch, "01"), (epoch, "01"), (epoch + 10, "02"), (epoch + 20, "03")]
        batch(epoch, *rows)
        want += rows
    with monkeypatch.context() as stopped:  # a run that stops before it switches the index
        stopped.setattr(CP, "write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact("03", 3)
    assert read() == sorted(want)
    assert compact("03", 2) == ["01", "02"] and read() == sorted(want)  # batch 3 may still be running
    assert compact("03", 3) == ["01", "02"] and read() == sorted(want) and compact("03", 3) == []
    batch(4, (99, "01"), (24, "03"))  # a late row of a closed hour
    want += [(99, "01"), (24, "03")]
    assert read() == sorted(want)
    assert compact("03", 4) == ["01"] and read() == sorted(want)
    table_read = CP.read_compacted(spark, table, compacted, SCHEMA, "hour")
    opened = [r[0] for r in table_read.select(F.input_file_name()).distinct().collect()]
    assert len([f for f in opened if "/table/" in f]) == len(glob.glob(f"{table}/hour=03/*/*.parquet")) and len([f for f in opened if "/compacted/" in f]) == 2
    # The others' files are passed over by the names of their folders.
    assert "DataFilters: []" in table_read._jdf.queryExecution().executedPlan().toString().split("Union")[-1]
