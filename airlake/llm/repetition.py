"""Quality rules for documents: length, repeated windows and repeated passages.

Repeated passages come from suffix arrays over words. Many documents are
handled in one array: a word's number is its own in each document, so equal
runs of words always lie within one document. Sorting by doubling prefixes
gives the order of suffixes, and the same ranks give the longest common prefix
of neighbours. Each suffix's longest repeat spans words; the spans' union is
the share of the text that repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import scan, text_slices

# Text that is measured at a time.
SLICE_BYTES = 1 << 22

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_covered", "longest_repeat")


def dense(keys: np.ndarray) -> np.ndarray:
    """Rank of each key among the distinct keys, from 0."""
    order = np.argsort(keys)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return rank


def longest_repeats(words: np.ndarray, least: int) -> np.ndarray:
    """For each position, the length of the longest run of words from there that occurs again.

    Lengths under ``least`` count as 0. ``words`` must hold different numbers
    for different documents.
    """
    n, repeats = len(words), np.zeros(len(words), np.int64)
    if n < 2:
        return repeats
    # ranks[k] orders the runs of 2**k words.
    ranks = [dense(words)]
    while ranks[-1].max() < n - 1:
        step, last = 1 << (len(ranks) - 1), ranks[-1]
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = last[step:] + 1
        ranks.append(dense(last * (n + 1) + after))
    order = np.argsort(ranks[-1])
    here, there = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in reversed(range(len(ranks) - 1)):
        inside = np.flatnonzero((here + (1 << k) <= n) & (there + (1 << k) <= n))
        same = inside[ranks[k][here[inside]] == ranks[k][there[inside]]]
        common[same] += 1 << k
        here[same] += 1 << k
        there[same] += 1 << k
        here[here >= n], there[there >= n] = n, n
    np.maximum.at(repeats, order[:-1], common)
    np.maximum.at(repeats, order[1:], common)
    repeats[repeats < least] = 0
    return repeats


def covered(lengths: np.ndarray) -> np.ndarray:
    """Whether each position lies in a span; ``lengths`` are those of the spans that start at each."""
    reach = np.maximum.accumulate(np.arange(len(lengths)) + lengths)
    return reach > np.arange(len(lengths))


def measure(texts: pa.Array, least: int) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text; null counts as empty."""
    texts = pc.fill_null(texts, "")
    count = len(texts)
    total = lambda doc, values=None: np.bincount(doc, values, count).astype(np.int64)

    def parts(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
        doc = np.repeat(np.arange(count), pc.list_value_length(lists).to_numpy())
        return doc, lists.flatten()

    doc, words = parts(pc.ascii_split_whitespace(texts))
    full = pc.greater(pc.binary_length(words), 0)
    doc, words = doc[full.to_numpy(zero_copy_only=False)], words.filter(full)
    line_doc, lines = parts(pc.split_pattern(texts, "\n"))
    full = pc.match_substring_regex(lines, r"[^ \t-\r]")
    line_doc, lines = line_doc[full.to_numpy(zero_copy_only=False)], lines.filter(full)
    line_keys = line_doc * (len(lines) + 1) + lines.dictionary_encode().indices.to_numpy()
    distinct = np.unique(line_keys) // (len(lines) + 1)

    numbers = dense(doc * (len(words) + 1) + words.dictionary_encode().indices.to_numpy())
    repeats = longest_repeats(numbers, 1)
    # A window of three words that occurs again starts where the longest repeat is three words or more.
    windows = covered(np.where(repeats >= 3, 3, 0)) if len(words) else np.zeros(0, bool)
    repeats[repeats < least] = 0
    longest = np.zeros(count, np.int64)
    np.maximum.at(longest, doc, repeats)
    return {
        "n_words": total(doc), "word_chars": total(doc, pc.utf8_length(words).to_numpy()),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy().astype(np.int64),
        "n_dup_lines": total(line_doc) - total(distinct), "n_repeat_words": total(doc, windows),
        "repeat_covered": total(doc, covered(repeats)) if len(words) else total(doc), "longest_repeat": longest,
    }


@dataclass(frozen=True)
class QualityRules:
    """Limits that a document must keep.

    A document fails the base rules if it has under ``least_words`` words or
    over ``window_share`` of them lie in three-word windows that occur again.
    It is also rejected if passages of ``least_repeat`` words or more that
    occur again cover over ``covered_share`` of it, or the longest has over
    ``longest_repeat`` words. Null and empty texts have no words and so fail.
    """

    least_words: int = 50
    window_share: float = 0.5
    least_repeat: int = 8
    covered_share: float = 0.3
    longest_repeat: int = 200

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The measures of each text with ``base_failed`` and ``kept``."""
        m = measure(texts, self.least_repeat)
        failed = (m["n_words"] < self.least_words) | (m["n_repeat_words"] > self.window_share * m["n_words"])
        repeats = (m["repeat_covered"] > self.covered_share * m["n_words"]) | (m["longest_repeat"] > self.longest_repeat)
        return {**m, "base_failed": failed, "kept": ~failed & ~repeats}


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """``id_col``, the measures, ``base_failed`` and ``kept`` of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            judged = rules.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, judged.values())], ["key", *judged])

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    measures = ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(judge, f"key {kind}, {measures}, base_failed boolean, kept boolean").withColumnRenamed("key", id_col)


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs``, with all their columns, that keep the rules."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, SLICE_BYTES):
            yield batch.filter(pa.array(rules.judge(batch.column(place))["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(scan(spark, data_dir, "documents"))
