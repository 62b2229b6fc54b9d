"""Token counts of whole texts, to plan budgets without keeping any ids.

The tokenizer gets batches of about equal bytes, so that many short texts and
one long text take the same memory. A longer text is cut where no token can lie
across the cut: no string of the vocabulary holds the two characters side by
side. Each part keeps the character before it, because tokenizers treat the
start of a text in their own way, and that character's tokens are taken off
again. So the sum over the parts is the count of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import scan
from airlake.llm.encoding import tokenizer_path

# Characters that the tokenizer gets at once, and at which a text is cut.
BATCH_CHARS = 1 << 18
PART_CHARS = 1 << 16


class TokenCounter:
    """Counts tokens as a tokenizer file's own library does.

    ``.model`` files are read by sentencepiece, ``.json`` files by tokenizers.
    No begin, end or other special token is added, and nothing is truncated or
    padded.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            vocabulary = map(model.id_to_piece, range(model.get_piece_size()))
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self._is_plain = lambda text: model.normalize(text).removeprefix("▁") == text.replace(" ", "▁")
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            vocabulary = tokenizer.get_vocab(with_added_tokens=True)
            self._encode = lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            # Other characters may be spelled in bytes or divided by rules of the file.
            self._is_plain = lambda text: text.isascii() and text[0].isalpha() and text[1] == " " and text[2].isalpha()
        strings = [s.replace("▁", " ").replace("Ġ", " ") for s in vocabulary]
        self._joined = {s[i : i + 2] for s in strings for i in range(len(s) - 1)}
        self._alone: dict[str, int] = {}

    def _is_safe(self, text: str, at: int) -> bool:
        return text[at - 1 : at + 1] not in self._joined and not text[at - 1].isspace() and self._is_plain(text[at - 1 : at + 2])

    def _parts(self, text: str) -> Iterator[tuple[str, int]]:
        """Parts of a text, each with the tokens to take off its count."""
        start, taken = 0, 0
        while len(text) - start > PART_CHARS:
            cut = next((i for i in range(start + PART_CHARS, len(text) - 1) if self._is_safe(text, i)), None)
            if cut is None:
                break
            yield text[max(start - 1, 0) : cut], taken
            start, before = cut, text[cut - 1]
            if before not in self._alone:
                self._alone[before] = len(self._encode([before])[0])
            taken = self._alone[before]
        yield text[max(start - 1, 0) :], taken

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        totals = np.zeros(len(texts), np.int64)
        held, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for part, taken in self._parts(text.as_py() or ""):
                totals[i] -= taken
                held.append(part)
                owners.append(i)
                size += len(part)
                if size >= BATCH_CHARS:
                    np.add.at(totals, owners, [len(ids) for ids in self._encode(held)])
                    held, owners, size = [], [], 0
        if held:
            np.add.at(totals, owners, [len(ids) for ids in self._encode(held)])
        return totals


_counters: dict[str, TokenCounter] = {}


def counter_for(path: str) -> TokenCounter:
    """This process's counter for a tokenizer file, kept from task to task."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Null and empty texts have no bytes, and the tokens that the library gives
    an empty text. Repeated rows are counted each. An empty table gives no rows.
    A text in which no cut is safe goes to the tokenizer as a whole.
    """
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), n_bytes, pa.array(counter_for(path).count(texts))], ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", id_col)


def token_counts_job(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(scan(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
