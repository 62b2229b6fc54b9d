"""Spelling variants of a vocabulary: words that differ in one letter, and the form that each most likely stands for.

Every beginning of a word is a node of a trie, every end one of a trie of the
reversed words, and both kinds of nodes are numbered. A word without its letter
at some place is then a pair of numbers: the node before the place and the node
behind it. Words that share such a pair differ in that letter alone; a word whose
two parts meet there without a letter lacks just that one. No string is compared,
and since words are distinct, at most one word for each letter of the alphabet
shares a pair, however large the vocabulary.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import new_folder, scan

# Letters are A-Z, a-z and U+00C0 to U+00FF, one byte each in Latin-1; only A-Z become lower case.
LETTERS = bytes(b if b >= 0xC0 or b < 0x80 and chr(b).isalpha() else 0x20 for b in range(256)).lower()
# Different words that a task counts before it hands them on.
MOST_WORDS = 500_000
# Beginnings up to this length are numbered by their letters; words that share one are scanned in a row.
PACKED = 7


def damaged(word: bytes, doc_id: object, every: int) -> bytes:
    """``word`` without one letter if the checksum of the document's id and the word is a multiple of ``every``."""
    mark = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode()))
    if mark % every:
        return word
    at = mark % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2, damage_every: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of some length that occur often enough.

    With ``damage_every``, one occurrence in so many first loses a letter, which
    gives a vocabulary with known misspellings. Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in totals], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(totals.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
                words = [w for w in words if len(w) >= least_letters]
                if damage_every:
                    for word, n in Counter(words).items():
                        word = damaged(word, doc_id, damage_every)
                        if len(word) >= least_letters:
                            totals[word] += n
                else:
                    totals.update(words)
                if len(totals) > MOST_WORDS:
                    yield counted()
                    totals.clear()
        yield counted()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class TrieNumbers:
    """Numbers the trie nodes of words that arrive in order.

    Only the nodes of the word before are held: in sorted order, a node's words
    follow each other. Short beginnings are their letters read as a number, the
    same in every task; longer ones take numbers of the task's own.
    """

    def __init__(self, task: int):
        self.next = (1 << 62) + (task << 38)
        self.word, self.nodes = b"", np.zeros(1, np.int64)

    def nodes_of(self, word: bytes) -> np.ndarray:
        """The node of each beginning of ``word``, from the empty one to the whole word."""
        n = min(len(word), len(self.word))
        apart = np.flatnonzero(np.frombuffer(word, np.uint8, n) != np.frombuffer(self.word, np.uint8, n)) if n else ()
        shared = int(apart[0]) if len(apart) else n
        nodes = np.empty(len(word) + 1, np.int64)
        nodes[: shared + 1] = self.nodes[: shared + 1]
        for i in range(shared + 1, min(PACKED, len(word)) + 1):
            nodes[i] = int.from_bytes(word[:i], "big")
        new = max(0, len(word) - max(shared, PACKED))
        if new:
            nodes[-new:] = np.arange(self.next, self.next + new)
            self.next += new
        self.word, self.nodes = word, nodes
        return nodes


def trie_order(words: DataFrame, word: Column) -> DataFrame:
    """Rows sorted by ``word``; those that begin with the same letters lie in one partition."""
    return words.withColumn("key", word).repartitionByRange(F.substring("key", 1, PACKED)).sortWithinPartitions("key")


def numbered(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``) with ``id``, which rises in code point order, and ``before``, the node of each beginning."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TrieNumbers(TaskContext.get().partitionId())
        for batch in batches:
            nodes = [trie.nodes_of(w.as_py().encode("latin-1")).tobytes() for w in batch.column("word")]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(nodes, pa.binary())], ["word", "n", "before"])

    path = new_folder(words.sparkSession, "vocabulary")
    out = trie_order(words, F.col("word")).select("word", "n").mapInArrow(number, "word string, n long, before binary")
    out.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    return words.sparkSession.read.schema("word string, n long, before binary, id long").parquet(path)


# What a row of a pair of nodes stands for.
WHOLE, SKIP, SKIP_IN_RUN = 0, 1, 2


def node_pairs(vocabulary: DataFrame) -> DataFrame:
    """``before``, ``behind``, ``kind``, ``id`` and ``n``: the pairs of nodes of every word.

    ``SKIP`` pairs leave out one letter. Leaving out any letter of "ll" gives the
    same string, so all but the last letter of such a run are ``SKIP_IN_RUN``.
    ``WHOLE`` pairs leave out nothing: another letter could stand there.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TrieNumbers(TaskContext.get().partitionId())
        for batch in batches:
            parts, owners, size = [], [], 0
            ids, counts = batch.column("id").to_numpy(), batch.column("n").to_numpy()

            def joined() -> pa.RecordBatch:
                before, behind, kind = map(np.concatenate, zip(*parts, strict=True))
                of = np.repeat(owners, [len(p[0]) for p in parts])
                return pa.RecordBatch.from_arrays([*map(pa.array, (before, behind, kind, ids[of], counts[of]))], ["before", "behind", "kind", "id", "n"])

            for i, (key, nodes) in enumerate(zip(batch.column("key"), batch.column("before"), strict=True)):
                word = key.as_py().encode("latin-1")[::-1]
                before, behind = np.frombuffer(nodes.as_py(), np.int64), trie.nodes_of(word[::-1])[::-1]
                letters = np.frombuffer(word, np.uint8)
                in_run = np.append(letters[:-1] == letters[1:], False)
                kinds = np.concatenate([np.where(in_run, SKIP_IN_RUN, SKIP), np.full(len(before), WHOLE)]).astype(np.int8)
                parts.append((np.concatenate([before[:-1], before]), np.concatenate([behind[1:], behind]), kinds))
                owners.append(i)
                size += len(kinds)
                if size > 100_000:
                    yield joined()
                    parts, owners, size = [], [], 0
            if parts:
                yield joined()

    return trie_order(vocabulary, F.reverse("word")).select("key", "before", "id", "n").mapInArrow(pair, "before long, behind long, kind byte, id long, n long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (``n``, ``id``) for every word that has near words.

    ``best`` is the near word of largest ``n``, the first in code point order among equals.
    """
    member = F.struct((-F.col("n")).alias("less"), "id", "kind")
    groups = node_pairs(vocabulary).groupBy("before", "behind").agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    groups = groups.select("members", F.explode("members").alias("own"))

    def is_near(other: Column) -> Column:
        replaced = (other["kind"] != WHOLE) & (F.col("own.kind") != WHOLE)
        inserted = (other["kind"] + F.col("own.kind") == SKIP)  # one of the two is the whole word
        return (other["id"] != F.col("own.id")) & (replaced | inserted)

    near = groups.select("own.id", F.filter("members", is_near).alias("near")).where(F.size("near") > 0)
    first = F.col("near")[0]
    best = F.struct(first["less"].alias("less"), first["id"].alias("id"))
    found = near.select("id", F.size("near").cast("long").alias("n_near"), best.alias("best")).groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return found.select("id", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.id").alias("best"))


def followed(forms: DataFrame, steps: int) -> DataFrame:
    """``id`` and ``root``, the last word that ``forms`` (``id``, ``form``) lead to in up to ``steps`` steps.

    Every round doubles the steps taken.
    """
    spark, roots = forms.sparkSession, forms.select("id", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(1, steps))))):
        path = new_folder(spark, "roots")
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root")).write.parquet(path)
        roots = spark.read.schema("id long, root long").parquet(path)
    return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words`` (``word``, ``n``).

    Two words are near if one letter inserted, deleted or replaced makes them
    equal. A word's form is its near word of largest ``n`` (of equals, the first
    in code point order), if that is at least ``ratio`` times its own, else null;
    ``root`` is where forms lead in the end, the word itself if it has none.
    ``word`` is distinct, not null, and of characters up to U+00FF. An empty
    table gives no rows.
    """
    spark, vocabulary = words.sparkSession, numbered(words)
    path = new_folder(spark, "near")
    near_words(vocabulary).write.parquet(path)
    near = spark.read.schema("id long, n_near long, best struct<n:long,id:long>").parquet(path)
    judged = vocabulary.select("id", "word", "n").join(near, "id", "left")
    has_form = F.col("best.n") >= ratio * F.col("n")
    forms = judged.where(has_form).select("id", F.col("best.id").alias("form"))
    # Each step multiplies the count by the ratio, which limits how many there can be.
    most, least = vocabulary.agg(F.max("n"), F.min("n")).first()
    roots = followed(forms, int(math.log((most or 1) / (least or 1), ratio)) + 1)
    names = vocabulary.select("id", "word")
    out = judged.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.id")).alias("form_id"), F.when(has_form, F.col("best.n")).alias("form_n"))
    out = out.join(roots, "id", "left")
    out = out.join(names.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
    out = out.join(names.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root", "left")
    return out.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely right spelling of every longer word of ``documents``, one occurrence in 31 first losing a letter."""
    return spelling_variants(count_words(scan(spark, data_dir, "documents"), damage_every=31))
