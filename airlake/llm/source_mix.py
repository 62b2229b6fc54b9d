"""Mixing sources to target weights with balanced sampling.

A source's target sets how often each of its documents is taken on average: a
whole number of times, and once more with some probability. The cube method
draws those last ones. It moves three open probabilities at a time along the
direction that changes neither the expected number of documents nor their
expected words, until one of the three is 0 or 1. Two are left over in each
group; they meet those of other groups, and the last two of a source are
settled so that its words come out nearest.
"""

from __future__ import annotations

import random
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.common import WORD_PATTERN, new_folder, scan

# Documents whose probabilities one task settles together.
GROUP_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, have ``weights``, repeated as
    needed. They share ``share`` times all sizes by weight; no target exceeds
    ``most`` times its source's size, and what that leaves over goes to the
    others by weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1)
    ranked = sources.select("*", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit"))
    # Sources reach their limits in this order as the level (target per weight) rises.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * float(share) - before) / rest
    levels = ranked.withColumn("level", level)
    levels = levels.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def fly(chances: list[float], sizes: list[int], rng: random.Random) -> list[float]:
    """Settle all but two probabilities, keeping their sum and their sum weighted by size.

    Each keeps its mean: it ends at 1 as often as it began with.
    """
    chances, held = list(chances), []
    for k in range(len(chances)):
        if not 0 < chances[k] < 1:
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        move = [sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b]]
        if not any(move):
            move = [1, -1, 0]
        up = min((1 - chances[i]) / m if m > 0 else -chances[i] / m for i, m in zip(held, move, strict=True) if m)
        down = min(chances[i] / m if m > 0 else (chances[i] - 1) / m for i, m in zip(held, move, strict=True) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            chances[i] += step * m
            if chances[i] < 1e-9 or chances[i] > 1 - 1e-9:
                chances[i] = round(chances[i])
        held = [i for i in held if 0 < chances[i] < 1]
    return chances


def land(chances: list[float], sizes: list[int], wanted: float) -> list[float]:
    """Settle the last two probabilities or fewer so that the words taken come nearest to ``wanted``.

    Then one document taken may change places with one left out, if that comes
    nearer still.
    """
    out, last = np.array(chances, float), [i for i, c in enumerate(chances) if 0 < c < 1]
    sizes = np.array(sizes, float)
    out[last] = 0
    short = wanted - out @ sizes
    picks = [[k >> i & 1 for i in range(len(last))] for k in range(1 << len(last))]
    out[last] = min(picks, key=lambda pick: (abs(short - np.dot(pick, sizes[last])), pick))
    short = wanted - out @ sizes
    taken, left = np.flatnonzero(out == 1), np.flatnonzero(out == 0)
    if len(taken) and len(left):
        taken = taken[np.argsort(sizes[taken], kind="stable")]
        near = np.searchsorted(sizes[taken], sizes[left] - short)  # what a taken one should hold
        near = np.stack([np.maximum(near - 1, 0), np.minimum(near, len(taken) - 1)])
        after = np.abs(short - sizes[left] + sizes[taken[near]])
        side, i = np.unravel_index(after.argmin(), after.shape)
        if after[side, i] < abs(short):
            out[left[i]], out[taken[near[side, i]]] = 1, 0
    return out.tolist()


UNIT = "id long, content long, source string, size long, source_size long, target double, copies long, chance double"


def settle_last(drawn: list[float], chances: list[float], sizes: list[int]) -> list[float]:
    """``land`` over the units whose chances were open."""
    units = [i for i, c in enumerate(chances) if 0 < c < 1]
    landed = land([drawn[i] for i in units], [sizes[i] for i in units], sum(chances[i] * sizes[i] for i in units))
    for i, value in zip(units, landed, strict=True):
        drawn[i] = value
    return drawn


def draw_group(table: pa.Table, last: bool) -> pa.Table:
    """Draw the chances of one group; the ``last`` draw leaves none open."""
    # Long documents first: what stays open at the end tends to be short.
    table = table.sort_by([("size", "descending"), ("id", "ascending"), ("content", "ascending")])
    sizes, chances = table.column("size").to_pylist(), table.column("chance").to_pylist()
    seed = repr((table.column("source")[0].as_py(), table.column("group")[0].as_py(), len(sizes), sum(sizes)))
    drawn = fly(chances, sizes, random.Random(zlib.crc32(seed.encode())))
    if last:
        drawn = settle_last(drawn, chances, sizes)
    place = table.schema.get_field_index("chance")
    return table.set_column(place, table.schema.field(place), pa.array(drawn, pa.float64())).drop_columns(["group"])


def draw_some(table: pa.Table) -> pa.Table:
    return draw_group(table, last=False)


def draw_last(table: pa.Table) -> pa.Table:
    return draw_group(table, last=True)


def settle(units: DataFrame) -> DataFrame:
    """Draw every ``chance``, balanced within each source, and add it to ``copies``.

    Each round settles all but two chances of every group, so a few rounds do
    for any number of rows.
    """
    spark, done, last = units.sparkSession, [], False
    while not last:
        counts = units.groupBy("source").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups")).withColumnRenamed("source", "_source")
        last = (counts.agg(F.max("groups")).first()[0] or 1) == 1
        dealt = units.join(counts, units["source"].eqNullSafe(counts["_source"]))
        dealt = dealt.select(*units.columns, F.pmod(F.xxhash64("id", "content"), F.col("groups")).alias("group"))
        path, draw = new_folder(spark, "mix"), draw_last if last else draw_some
        dealt.groupBy("source", "group").applyInArrow(draw, UNIT).write.parquet(path)
        drawn = spark.read.schema(UNIT).parquet(path)
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(drawn.where(~is_open))
        units = drawn.where(is_open)
    out = reduce(DataFrame.unionAll, done)
    return out.withColumn("copies", F.col("copies") + F.col("chance").cast("long")).drop("chance")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often each row of ``docs`` is taken: ``copies``, from 0 to ``most``.

    Sizes are words. Also returns ``id``, ``content`` (a hash of the text),
    ``source``, ``size``, ``source_size`` and ``target``. The same input gives
    the same draw. A null text has no words, a null source is a source of its
    own, and rows without words are never taken.
    """
    sized = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("content"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    )
    path = new_folder(docs.sparkSession, "sizes")
    sized.write.parquet(path)
    sized = docs.sparkSession.read.schema("id long, content long, source string, size long").parquet(path)
    targets = source_targets(sized, weights, share, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).drop("_source")
    units = units.withColumn("copies", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("long"))
    return settle(units.withColumn("chance", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0)))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options: object) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Rows that repeat both id and text are taken as often as any of them. The
    documents pass through one exchange, at every size.
    """
    mixed = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    taken = mixed.where("copies > 0").groupBy(F.col("id").alias("taken_id"), F.col("content").alias("taken_content")).agg(F.max("copies").alias("copies"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("content"))
    same = F.col("id").eqNullSafe(F.col("taken_id")) & (F.col("content") == F.col("taken_content"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return keyed.join(taken.hint("merge"), same).select("row", times.alias("time")).select("row.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's size and target."""
    mixed = mix_sources(scan(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
