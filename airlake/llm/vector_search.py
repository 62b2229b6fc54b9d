"""Exact search for the largest inner products.

Vectors are rotated onto the principal directions of all vectors, so the first
coordinates hold most of their length, and each block of candidates is sorted
by length, longest first. A query's score with a candidate is at most the inner
product of their first coordinates plus the product of the lengths of the rest
(Cauchy-Schwarz). Candidates that can't reach the query's worst result so far
are skipped; when even the product of the whole lengths can't, so are all that
follow. Scores of the rest are computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.common import new_folder, scan

# Rows in a block of queries and in a block of candidates.
QUERY_ROWS, CANDIDATE_ROWS = 2_048, 16_384


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component x as floor(scale * x).

    Leaves out vectors that are null or hold null or non-finite components.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, finite))
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return kept.select(F.col(id_col).cast("long").alias("id"), parts.alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal columns, the direction with most of all vectors' length first.

    Tasks send one ``width`` x ``width`` sum of outer products each.
    """

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(outer, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(width * width)
    for cell, value in cells:
        total[cell] = value
    return np.linalg.svd(total.reshape(width, width))[0]


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int, run: int = 1024,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of the query, candidate id and score of the ``k`` best of a block for each query."""
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    q_lengths, n = np.linalg.norm(queries.astype(float), axis=1), len(queries)
    lead = max(1, len(turn) // 4)
    turned, q_turned = vectors @ turn, queries @ turn
    rest, q_rest = np.linalg.norm(turned[:, lead:], axis=1), np.linalg.norm(q_turned[:, lead:], axis=1)
    in_floats = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * len(turn) < 2**52
    none = np.iinfo(np.int64).min
    scores, found = np.full((n, k), none), np.full((n, k), -1)  # ascending; the worst comes first
    for first in range(0, len(ids), run):
        part, worst = slice(first, first + run), scores[:, 0].astype(float)
        slack = 1e-9 * (1 + q_lengths * lengths[first])  # for rounding in the rotated values
        asking = np.flatnonzero(q_lengths * lengths[first] + slack >= worst)
        if not len(asking):
            break
        bound = q_turned[asking, :lead] @ turned[part, :lead].T + np.outer(q_rest[asking], rest[part]) + slack[asking, None]
        row, c = np.nonzero((bound >= worst[asking, None]) & (query_ids[asking, None] != ids[part]))
        q = asking[row]
        if in_floats and len(q) > bound.size // 8:
            score = np.rint(queries[asking].astype(float) @ vectors[part].astype(float).T).astype(np.int64)[row, c]
        else:
            pairs = (slice(i, i + 65536) for i in range(0, len(q), 65536))
            score = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", queries[q[i]], vectors[part][c[i]]) for i in pairs)])
        good = score >= scores[q, 0]
        q, c, score = q[good], ids[part][c[good]], score[good]
        # The k best of what each query had and what this run adds; of equal scores the smaller id is better.
        touched, q = np.unique(q, return_inverse=True)
        owner = np.concatenate([np.repeat(np.arange(len(touched)), k), q])
        pool, other = np.concatenate([scores[touched].ravel(), score]), np.concatenate([found[touched].ravel(), c])
        by = np.lexsort((-other, pool, owner))
        last = np.cumsum(np.bincount(owner, minlength=len(touched)))[:, None] - np.arange(k, 0, -1)
        scores[touched], found[touched] = pool[by][last], other[by][last]
    filled = scores > none
    return np.nonzero(filled)[0], found[filled], scores[filled]


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the column ``id``. Components count as
    floor(``scale`` * x), and scores are whole. Ties go to the smaller id. A
    vector never meets one with its own id; vectors that are null or hold null
    or non-finite components take no part, and shorter ones end in zeros. Each
    row that asks gets its own matches, also if its id is repeated.
    """
    spark, path = vectors.sparkSession, new_folder(vectors.sparkSession, "vectors")
    # Numbered as they are written, so every later read sees the same numbers.
    whole_numbers(vectors, id_col, vector_col, scale).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.schema("id long, vector array<long>, row long").parquet(path)
    total, width, asked = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if(is_query)).first()
    width = width or 1
    turn = principal_directions(rows, width)
    blocks, query_blocks = -(-total // CANDIDATE_ROWS) or 1, -(-asked // QUERY_ROWS) or 1

    # Every block of queries meets every block of candidates, each pair in a group of its own.
    block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where(is_query).select("row", "id", "vector", F.lit(True).alias("asks"), block(query_blocks, 1).alias("query_block"), every(blocks).alias("block"))
    right = rows.select("row", "id", "vector", F.lit(False).alias("asks"), every(query_blocks).alias("query_block"), block(blocks, 2).alias("block"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        values = table.column("vector").combine_chunks()
        values = matrix(values.chunk(0) if isinstance(values, pa.ChunkedArray) else values, width)
        query, found, scores = best_of_block(ids[asks], values[asks], ids[~asks], values[~asks], turn, k)
        return pa.table({"row": table.column("row").to_numpy()[asks][query], "query_id": ids[asks][query], "vec_id": found, "score": scores})

    pairs = left.unionAll(right).groupBy("query_block", "block").applyInArrow(search, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_products(scan(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, 20)
