"""Token ids on disk, each document compressed alone against a shared dictionary.

A store is a folder with two Parquet datasets:

* ``dictionary``: one row with a Zstandard dictionary trained on serialised id
  arrays, and its SHA-256;
* ``blocks``: runs of consecutive documents. A row holds their ids, their token
  counts, where each document's frame ends (the offset index), the frames in a
  row and the dictionary's hash.

Ids are little-endian, two bytes wide if the vocabulary allows, else four. To
read a short document, its block is found by the id range that Parquet keeps
for each row group, and one frame is decompressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.common import in_id_order, new_folder, scan, text_slices
from airlake.llm.encoding import encoder_for, tokenizer_path, with_end

# Text that a task encodes at a time.
ENCODED_BYTES = 1 << 23

BLOCK_SCHEMA = (
    "part int, before_block long, first_id long, last_id long, block_tokens long, doc_ids array<long>, "
    "n_tokens array<long>, frame_ends array<long>, frames binary, id_bytes int, dictionary_sha256 string"
)


def _id_type(path: str) -> str:
    return "<u2" if encoder_for(path).vocabulary_size() <= 1 << 16 else "<u4"


def train_dictionary(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    sample_docs: int = 512, sample_ids: int = 4096, dictionary_bytes: int = 1 << 15,
) -> bytes:
    """A Zstandard dictionary trained on serialised ids.

    The sample is the ``sample_docs`` documents whose ids hash lowest, with
    ``sample_ids`` ids of each at most, so at most 8 MB reach the driver. It
    only affects how well the frames compress. Samples too small to train on
    serve as a dictionary themselves.
    """
    chosen = [r[0] for r in docs.select(F.col(id_col).alias("id")).where("id is not null").orderBy(F.xxhash64("id"), "id").limit(sample_docs).collect()]

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = encoder_for(tokenizer_file), _id_type(tokenizer_file)
        for batch in batches:
            ids, ends = with_end(*encoder.encode(batch.column(0)), end_id)
            parts = [x[:sample_ids].astype(kind).tobytes() for x in np.split(ids, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["ids"])

    texts = docs.where(F.col(id_col).isin(chosen)).select(F.col(text_col).alias("text"))
    samples = sorted(bytes(r[0]) for r in texts.limit(2 * sample_docs).mapInArrow(serialise, "ids binary").collect())
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:dictionary_bytes]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    block_docs: int = 256,
) -> None:
    """Write the ids of every whole text, ``end_id`` after each, in ascending id order.

    A null text counts as empty: its document is the end id alone. Repeated
    ids stay separate documents, ordered by text; a null id comes first.
    A block holds ``block_docs`` documents at most.
    """
    spark = docs.sparkSession
    data = train_dictionary(docs, tokenizer_file, end_id, id_col, text_col)
    sha = hashlib.sha256(data).hexdigest()
    spark.createDataFrame([(sha, bytearray(data))], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, kind = encoder_for(tokenizer_file), _id_type(tokenizer_file)
        own = _dictionary(data)
        compressor = zstandard.ZstdCompressor(level=3, **({"dict_data": own} if own else {}))
        schema = pa.schema([
            ("part", pa.int32()), ("before_block", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
            ("block_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
            ("frame_ends", pa.list_(pa.int64())), ("frames", pa.binary()), ("id_bytes", pa.int32()), ("dictionary_sha256", pa.string()),
        ])
        part, before = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches, "text", ENCODED_BYTES):
            flat, ends = with_end(*encoder.encode(rows.column("text")), end_id)
            documents, all_keys = np.split(flat.astype(kind), ends[:-1]), rows.column("id").to_pylist()
            for first in range(0, len(documents), block_docs):
                some, keys = documents[first : first + block_docs], all_keys[first : first + block_docs]
                frames, counts = [compressor.compress(x.tobytes()) for x in some], [len(x) for x in some]
                present = [k for k in keys if k is not None]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before_block": before, "first_id": min(present, default=None), "last_id": max(present, default=None),
                    "block_tokens": sum(counts), "doc_ids": keys, "n_tokens": counts, "frame_ends": np.cumsum([len(f) for f in frames]),
                    "frames": b"".join(frames), "id_bytes": int(kind[-1]), "dictionary_sha256": sha,
                }], schema=schema)
                before += sum(counts)

    in_id_order(docs, id_col, text_col).mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def _load_dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    sha, data = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(data).hexdigest() != sha:
        raise ValueError(f"{path}: the dictionary does not match its hash")
    return sha, bytes(data)


def _frames(row: dict, sha: str, decompressor: zstandard.ZstdDecompressor, only: int | None = None) -> Iterator[tuple]:
    """Id, token offset in the block and ids (four bytes each) of a block's documents."""
    if row["dictionary_sha256"] != sha:
        raise ValueError(f"block written with dictionary {row['dictionary_sha256']}, store has {sha}")
    begin = at = 0
    for key, count, end in zip(row["doc_ids"], row["n_tokens"], row["frame_ends"], strict=True):
        if only is None or key == only:
            yield key, at, np.frombuffer(decompressor.decompress(row["frames"][begin:end]), f"<u{row['id_bytes']}").astype("<u4")
        begin, at = end, at + count


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers.
    """
    sha, data = _load_dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file that was written, so the window and the broadcast stay small.
    parts = blocks.groupBy("part").agg(F.sum("block_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("before_part"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _dictionary(data)
        decompressor = zstandard.ZstdDecompressor(**({"dict_data": own} if own else {}))
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                start = row["before_part"] + row["before_block"]
                docs = [(key, start + at, ids.tobytes()) for key, at, ids in _frames(row, sha, decompressor)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*docs, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "start", "ids"]
                )

    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of each document with this id, without decompressing any other."""
    sha, data = _load_dictionary(spark, path)
    own = _dictionary(data)
    decompressor = zstandard.ZstdDecompressor(**({"dict_data": own} if own else {}))
    rows = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    return [ids for row in rows.orderBy("part", "before_block").toLocalIterator() for _, _, ids in _frames(row.asDict(), sha, decompressor, doc_id)]


def token_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents and summarise each from the files.

    ``ids_crc32`` is the checksum of the ids as unsigned 32-bit integers.
    """
    path = new_folder(spark, "token_store")
    write_token_store(scan(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
