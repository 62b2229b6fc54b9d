"""Packing documents, in order, into training sequences of bounded length.

The ids of consecutive documents form one stream. Dynamic programming chooses
where to cut it into windows: a window pays for the padding it needs, a cut for
what it breaks (nothing at the end of a document, little at the end of a
sentence, more inside one). The cheapest start of each window is the minimum
over a sliding range, which a monotone queue gives in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import in_id_order, scan, text_slices
from airlake.llm.encoding import encoder_for, tokenizer_path, with_end

# Costs in tokens of padding.
SENTENCE_CUT, INNER_CUT, WINDOW = 2, 24, 64


def cut_windows(points: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """Ends of the windows that cost least in all.

    ``points`` are the allowed cuts, ascending, the first 0 and the last the
    stream's end, no two further apart than ``length``; ``costs`` is what a cut
    there costs. A window is padded to ``length`` unless its size is a power of
    two, and each window costs ``WINDOW`` besides, which keeps windows long.
    """
    at, extra = points.tolist(), costs.tolist()
    # Windows of a power of two, by their last point: the starts of those that end at j are exact[upto[j] : upto[j + 1]].
    index = np.full(at[-1] + 1, -1, np.int32)
    index[points] = np.arange(len(points))
    ends, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    power = 1
    while power < length:
        later = int(np.searchsorted(points, power))
        start = index[points[later:] - power]
        allowed = np.flatnonzero(start >= 0)
        ends.append(later + allowed)
        starts.append(start[allowed])
        power *= 2
    last = np.concatenate(ends)
    exact = np.concatenate(starts)[np.argsort(last, kind="stable")].tolist()
    upto = np.append(0, np.cumsum(np.bincount(last, minlength=len(at)))).tolist()
    best, came = [0.0] * len(at), [0] * len(at)
    queue = deque([0])  # starts within reach, their best + at ascending
    level = [0.0] * len(at)
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - length:
            queue.popleft()
        i = queue[0]
        cost = level[i] + length - here
        for k in exact[upto[j] : upto[j + 1]]:
            if best[k] < cost:
                i, cost = k, best[k]
        best[j], came[j] = cost + extra[j] + WINDOW, i
        level[j] = best[j] + here
        while queue and level[queue[-1]] >= level[j]:
            queue.pop()
        queue.append(j)
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = came[j]
    return np.array(ends[::-1], np.int64)


def cut_points(flat: np.ndarray, ends: np.ndarray, closes: np.ndarray, opens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts of a stream and what each costs.

    Documents and sentences may end a window. So that every stream can be cut,
    each ``length / 64`` tokens allow a cut too, and so does every token of the
    last ``length``, where the rest is divided into windows that need no
    padding.
    """
    costs = np.full(len(flat) + 1, np.inf)
    costs[:: max(1, length // 64)] = INNER_CUT
    costs[-length - 1 :] = INNER_CUT
    costs[1:-1][closes[flat[:-1]] & opens[flat[1:]]] = SENTENCE_CUT
    costs[ends] = costs[0] = 0
    points = np.flatnonzero(costs < np.inf)
    return points, costs[points]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    stream_bytes: int = 1 << 23,
) -> DataFrame:
    """The pieces of documents that fill each sequence.

    Every whole text is encoded and followed by ``end_id`` (a null text is the
    end id alone), and each id lies in one piece. Columns: ``doc_id``;
    ``start``, the document's ids before the piece; ``ids``, little-endian
    unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``, unique but with
    gaps; ``offset``, where the piece begins in its sequence. Sequences follow
    document order. ``stream_bytes`` is about how much text is cut at a time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoder_for(tokenizer_file)
        words = encoder.pieces_of_vocabulary()
        closes = np.array([w.endswith((".", "!", "?", "Ċ", ".</w>", "!</w>", "?</w>")) for w in words])
        opens = np.array([w.startswith(("Ġ", "Ċ")) or "</w>" in w for w in words])
        sequence = TaskContext.get().partitionId() << 33
        for rows in text_slices(batches, "text", stream_bytes):
            flat, ends = with_end(*encoder.encode(rows.column("text")), end_id)
            cuts = cut_windows(*cut_points(flat, ends, closes, opens, length), length)
            bounds = np.union1d(np.append(cuts, 0), ends)
            begin, end = bounds[:-1], bounds[1:]
            doc, window = np.searchsorted(ends, begin, "right"), np.searchsorted(cuts, begin, "right")
            doc_start, window_start = np.append(0, ends[:-1]), np.append(0, cuts[:-1])
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(bounds.astype(np.int64) * 4), pa.py_buffer(flat.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([
                rows.column("id").take(pa.array(doc)), pa.array(begin - doc_start[doc]), ids.cast(pa.binary()),
                pa.array(np.diff(ends, prepend=0)[doc]), pa.array(sequence + window), pa.array(begin - window_start[window]),
            ], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)

    return in_id_order(docs, id_col, text_col).mapInArrow(pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; a row per piece, its ids as a checksum."""
    pieces = pack_documents(scan(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
