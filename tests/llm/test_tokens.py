"""Ids on disk and in sequences, against the tokenizer itself."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airlake.llm.encoding import TextEncoder, tokenizer_path
from airlake.llm.packing import cut_windows, pack_documents
from airlake.llm.token_store import read_document, read_token_store, write_token_store

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_tokenizer(name):
    texts = ["", None, " ", "  a  b ", "a\n\nb c", "İst is. it's don't\tx", "x́ y", " lead", "trail ", "<|endoftext|> a", "x<|endoftext|>y <|endoftext|>. <|startoftext|>\n<|endoftext|>\nb", "endoftext|> <|endoftext", "a.\nB c.\r\nD", "数 学.\n中文", "a\x1cb c\x1c d", "w$$$ x' ² 12", "a b c"]
    ids, counts = TextEncoder(tokenizer_path(name)).encode(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(name, texts)


def test_token_store_round_trip(spark, docs, tmp_path):
    path = str(tmp_path / "store")
    write_token_store(docs, path, tokenizer_path(FILES[0]), block_docs=3)
    rows = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    source = docs.select("doc_id", "text").collect()
    assert [r.doc_id for r in rows] == sorted((s.doc_id for s in source), key=lambda i: (i is not None, i))
    texts = dict(source)
    start = 0
    for row, ids in zip(rows, plain_ids(FILES[0], [texts[r.doc_id] for r in rows]), strict=True):
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == [*ids, 1]
        start += len(ids) + 1
    assert [i.tolist() for i in read_document(spark, path, 6)] == [[*plain_ids(FILES[0], ["word"])[0], 1]]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    write_token_store(none, str(tmp_path / "none"), tokenizer_path(FILES[0]))
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0
    assert pack_documents(none, tokenizer_path(FILES[1])).count() == 0


def test_packing_places_each_id_once(docs):
    pieces = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_path(FILES[1]), length=256).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, ids in zip(by_doc, plain_ids(FILES[1], [texts[d] for d in by_doc]), strict=True):
        own = sorted(by_doc[doc], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*ids, 1]
        assert {p.doc_tokens for p in own} == {len(ids) + 1}
    sizes = []
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        sizes.append(at)
    assert max(sizes) <= 256 and sum(256 - s for s in sizes if s & (s - 1)) < 0.05 * sum(sizes)


def test_cuts_cost_least():
    rng = np.random.default_rng(3)
    for _ in range(30):
        points = np.append(0, np.cumsum(rng.integers(1, 9, 14)))
        costs = rng.integers(0, 9, 15).astype(float)

        def price(ends, length=16):
            sizes = np.diff([0, *ends])
            return sum((0 if s & (s - 1) == 0 else length - s) + 64 for s in sizes.tolist()) + sum(costs[np.searchsorted(points, e)] for e in ends)

        # Every way to cut.
        best = {0: 0.0}
        for j in range(1, len(points)):
            sizes = [(points[j] - points[i], i) for i in range(j) if points[j] - points[i] <= 16]
            best[j] = costs[j] + 64 + min(best[i] + (0 if s & (s - 1) == 0 else 16 - s) for s, i in sizes)
        assert price(cut_windows(points, costs, 16)) == best[len(points) - 1]
