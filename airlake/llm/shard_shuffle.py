"""A uniform shuffle of all rows into shards of equal row counts.

A communication matrix says how many rows of each block go to each shard. Its
entries are drawn from the hypergeometric distribution that a uniform shuffle
gives them, with exact shard totals. Each block is then put in random order and
dealt out by its row of the matrix, and each shard is put in random order
again. Together that is a uniform permutation, and no row count is left to
chance. All row work is column expressions, joins and windows.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.common import new_folder, scan

# Rows that one window sorts, and blocks that the rows are divided into.
RUN_ROWS, BLOCKS = 20_000, 64


def hypergeometric(good: int, bad: int, draws: int, rng: random.Random) -> int:
    """How many of ``draws`` rows, taken without replacement, are among the ``good``.

    Inverts the distribution from its mode outwards, so it takes about as many
    steps as the standard deviation, whatever the counts.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    peak = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - peak
    below, above, p, q = mode, mode, peak, peak
    while left > 0 and (below > low or above < high):
        if above < high:
            q *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= q
            if left <= 0:
                return above
        if below > low:
            p *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= p
            if left <= 0:
                return below
        if p < 1e-300 and q < 1e-300:
            break
    return mode


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows from each block to each shard under a uniform shuffle; sums match both lists."""
    rng, free, matrix = random.Random(seed), list(shard_rows), []
    for rows in block_rows:
        line, left, room = [], rows, sum(free)
        for k, here in enumerate(free):
            room -= here
            line.append(hypergeometric(here, room, left, rng))
            left -= line[-1]
            free[k] -= line[-1]
        matrix.append(line)
    return matrix


def placed(rows: DataFrame, group: str, seed: int, runs: int) -> DataFrame:
    """Add ``place``: a random order within each ``group``, without gaps from 0.

    Each group is sorted in ``runs`` parts by a hash, so no task sorts a whole one.
    """
    dealt = rows.withColumn("order", F.xxhash64("key", F.lit(seed))).withColumn("run", F.pmod(F.xxhash64("order"), F.lit(runs)))
    counts = dealt.groupBy(group, "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(group, "run", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "run").orderBy("order", "key")) - 1
    ordered = dealt.withColumn("within", within).join(counts, [group, "run"])
    return ordered.withColumn("place", F.col("within") + F.col("before")).drop("order", "run", "within", "before")


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Each row as the struct ``row``, with its ``shard`` and its ``slot`` there.

    Shards number from 0; their row counts differ by one at most, and slots
    have no gaps. Equal rows are shuffled like any others. The result depends
    only on ``seed``, the rows and how their files are split.
    """
    spark, path = rows.sparkSession, new_folder(rows.sparkSession, "shuffle")
    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("key"))
    keyed.withColumn("block", F.pmod("key", F.lit(BLOCKS)).cast("int")).write.parquet(path)
    blocked = spark.read.parquet(path)
    block_rows = dict(blocked.groupBy("block").count().collect())  # BLOCKS rows at most
    total = sum(block_rows.values())
    shard_rows = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([block_rows.get(b, 0) for b in range(BLOCKS)], shard_rows, seed)
    bounds = F.from_json(F.lit(json.dumps([list(accumulate(line)) for line in matrix])), "array<array<bigint>>")

    mixed = placed(blocked, "block", seed + 1, -(-total // (BLOCKS * RUN_ROWS)) or 1)
    shard = F.size(F.filter(F.element_at(bounds, F.col("block") + 1), lambda bound: bound <= F.col("place")))
    dealt = mixed.select("row", "key", shard.alias("shard"))
    out = placed(dealt, "shard", seed + 2, -(-total // (shards * RUN_ROWS)) or 1)
    return out.select("row", "shard", F.col("place").cast("long").alias("slot"))


def shard_shuffle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, over 40 shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = scan(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_to_shards(docs, 40).select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
