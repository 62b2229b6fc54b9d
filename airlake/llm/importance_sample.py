"""Importance resampling: the documents most like a target collection.

Words and word runs are hashed into buckets. A document's weight sums, over its
features, how much more common their buckets are in the target than in the
corpus. With a draw of Gumbel noise added to the weight, the highest scores are a
sample without replacement in proportion to the weights.

Ranks come from parallel sorting by regular sampling. Every partition sorts its
own rows and reports rows at regular steps; these give the splitters. Each
sorted run is cut at the splitters, the pieces of a segment meet and are merged,
and the rows of the segments before give a segment's first rank. Only segments
that hold drawn rows are exchanged.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.common import new_folder, scan

# Rows that one segment of the sort should hold, the most segments, and the regular samples of each.
SEGMENT_ROWS = 500_000
MOST_SEGMENTS = 1_000
SEGMENT_SAMPLES = 64
# Words whose buckets a worker remembers.
MOST_WORDS = 1_000_000

# Bytes that divide words become spaces; A-Z become lower case. Bytes above 127 belong to other letters.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FEATURES = "n_words long, n_features long, buckets binary"


class BucketOf(dict):
    """The bucket of each feature, hashed once."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


def feature_buckets(text: str, longest: int, bucket_of: BucketOf) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = text.encode().translate(WORD_BYTES).split()
    runs, found = words, []
    for size in range(1, longest + 1):
        found.append(np.fromiter(map(bucket_of.__getitem__, runs), np.uint32, len(runs)))
        if size < longest:
            runs = [b"%b %b" % pair for pair in zip(runs, words[size:], strict=False)]
    return len(words), np.concatenate(found)


def hashed_features(rows: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``rows`` (``id``, ``text``) with ``FEATURES`` in place of the text, kept in the shared folder.

    Texts are read once; the buckets take about half a word's bytes.
    """
    schema, path = f"id {rows.schema['id'].dataType.simpleString()}, {FEATURES}", new_folder(rows.sparkSession, "features")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = BucketOf(buckets)
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                n_words, own = feature_buckets(text.as_py() or "", longest, bucket_of)
                counts.append((n_words, len(own)))
                found.append(own.astype(np.uint16 if buckets <= 1 << 16 else np.uint32).tobytes())
                if len(bucket_of) > MOST_WORDS:
                    bucket_of.clear()
            n_words, n_features = np.array(counts, np.int64).reshape(-1, 2).T.copy()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words), pa.array(n_features), pa.array(found, pa.binary())], ["id", "n_words", "n_features", "buckets"])

    rows.mapInArrow(hash_texts, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def read_buckets(column: pa.Array, buckets: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16 if buckets <= 1 << 16 else np.uint32)


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall in each bucket: one number per bucket reaches the caller."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(read_buckets(batch.column(0), buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(buckets, np.int64)
    for row in rows:
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.floor(1000 * np.log((target + 1.0) * all_corpus / ((corpus + 1.0) * all_target))).astype(np.int64)


def gumbel_noise(ids: list, seed: int) -> np.ndarray:
    """Thousandths of a Gumbel draw that depends on the id and the seed only; null is an empty id."""
    draws = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:4] for i in ids)
    share = (np.fromiter((int.from_bytes(d, "big") for d in draws), np.float64, len(ids)) + 0.5) / 2**32
    return np.floor(-1000 * np.log(-np.log(share))).astype(np.int64)


def scored_rows(features: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row of features."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(0, np.cumsum(gains[read_buckets(batch.column("buckets"), len(gains))]))
            ends = np.cumsum(batch.column("n_features").to_numpy())
            weight = sums[ends] - sums[np.append(0, ends[:-1]).astype(np.int64)] if len(ends) else ends
            scores = weight + gumbel_noise(batch.column("id").to_pylist(), seed)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight), pa.array(scores)], ["id", "n_words", "n_features", "weight", "score"])

    kind = features.schema["id"].dataType.simpleString()
    return features.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long, score long")


KEY = ["a", "b", "c"]


def cut_run(keys: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """The segment of each of the sorted ``keys``: how many splitters lie at or before it."""
    places = np.searchsorted(keys, splitters)
    return np.cumsum(np.bincount(places, minlength=len(keys) + 1))[: len(keys)]


def ranked_rows(rows: DataFrame, share: float) -> DataFrame:
    """``rows`` with ``rank``, from 1 by falling ``score`` and rising ``id``, for the first ``share`` of them; others have null.

    ``rows`` has a long ``id``. It is read several times, so it should be a table.
    Equal rows take ranks that follow each other, and rows without an id come last among equal scores.
    """
    spark, columns = rows.sparkSession, rows.columns
    # The last part of the key divides rows that are equal in score and id.
    runs = rows.select("*", (-F.col("score")).alias("a"), F.coalesce("id", F.lit(2**63 - 1)).alias("b"), F.monotonically_increasing_id().alias("c")).sortWithinPartitions(*KEY)
    total = rows.count()
    wanted = int(Fraction(str(share)) * total)
    segments = min(MOST_SEGMENTS, -(-total // SEGMENT_ROWS))
    step = max(1, total // max(1, segments * SEGMENT_SAMPLES))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the partition
    samples = sorted(tuple(r) for r in runs.select(*KEY, place.alias("place")).where(F.col("place") % step == step // 2).select(*KEY).collect()) if segments > 1 else []
    kind = np.dtype([(k, np.int64) for k in KEY])
    splitters = np.array([samples[len(samples) * k // segments] for k in range(1, segments)] if samples else [], kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.empty(batch.num_rows, kind)
            for k in KEY:
                keys[k] = batch.column(k).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cut_run(keys, splitters).astype(np.int32))], [*batch.schema.names, "segment"])

    pieces = runs.mapInArrow(cut, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema) + ", segment int")
    path = new_folder(spark, "segments")
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)
    before, starts = 0, []
    for row in pieces.groupBy("segment").count().orderBy("segment").collect():
        starts.append((row.segment, before))
        before += row["count"]
    open_segments = [(s, at) for s, at in starts if at < wanted]
    first = F.element_at(F.create_map(*(F.lit(v) for pair in open_segments for v in pair)), F.col("segment")) if open_segments else F.lit(0)
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*KEY)) + first.cast("long")
    last = max((s for s, _ in open_segments), default=-1)
    drawn = pieces.where(F.col("segment") <= last).select(*columns, place.alias("rank"))
    rest = pieces.where(F.col("segment") > last).select(*columns, F.lit(None).cast("long").alias("rank"))
    return drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionAll(rest)


def importance_sample(
    docs: DataFrame, target: DataFrame, share: float = 0.1, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """``id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``rank`` counts the drawn rows from 1; it is null for rows that aren't
    drawn. ``share`` of the rows with ``least_words`` words or more are drawn.
    Null and empty texts have no features, weight 0 and are never drawn unless
    ``least_words`` is 0. Rows that share an id share their noise. An empty table
    gives no rows, and an empty target makes common buckets weigh less.
    """
    features = hashed_features(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), longest, buckets)
    wanted = hashed_features(target.select(F.lit(None).cast("long").alias("id"), F.col(target_text_col).alias("text")), longest, buckets)
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))
    path = new_folder(docs.sparkSession, "scores")
    scored = scored_rows(features, gains, seed)
    scored.write.parquet(path)
    scored = docs.sparkSession.read.schema(scored.schema).parquet(path)
    enough = F.col("n_words") >= least_words
    ranked = ranked_rows(scored.where(enough), share)
    return ranked.unionAll(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def importance_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document for a tenth that is most like the ``benchmark`` texts."""
    sample = importance_sample(scan(spark, data_dir, "documents"), scan(spark, data_dir, "benchmark"))
    return sample.withColumnRenamed("id", "doc_id")
