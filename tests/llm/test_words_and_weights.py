"""Token counts, spelling variants and importance sampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airlake.llm.encoding import tokenizer_path
from airlake.llm.importance_sample import importance_sample
from airlake.llm.spelling_variants import count_words, spelling_variants
from airlake.llm.token_counts import TokenCounter, count_tokens

FILES = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")


def plain_counts(name, texts):
    if name.endswith(".model"):
        return [len(i) for i in SentencePieceProcessor(model_file=tokenizer_path(name)).encode([t or "" for t in texts])]
    return [len(e.ids) for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_counts_of_parts_add_up(name, monkeypatch):
    monkeypatch.setattr("airlake.llm.token_counts.PART_CHARS", 7)
    monkeypatch.setattr("airlake.llm.token_counts.BATCH_CHARS", 50)
    rng = np.random.default_rng(5)
    pieces = ["a", "b", "the", " ", "  ", " and", "\n", "é", "é", "中", "文", "ﬁ", "<s>", "<|endoftext|>", "1", ".", "한", "ᅡ", "\t", "😀"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 60))) for _ in range(1500)] + [None, "", "a" * 500]
    assert TokenCounter(tokenizer_path(name)).count(pa.array(texts, pa.string())).tolist() == plain_counts(name, texts)


def test_token_counts_of_a_table(docs):
    rows = count_tokens(docs, tokenizer_path(FILES[0])).collect()
    texts = [r.text for r in docs.select("text").collect()]
    assert Counter((r.n_bytes, r.n_tokens) for r in rows) == Counter((len((t or "").encode()), n) for t, n in zip(texts, plain_counts(FILES[0], texts), strict=True))
    assert count_tokens(docs.limit(0), tokenizer_path(FILES[0])).count() == 0


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, ratio):
    forms, out = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[w], w) for w in counts if near(word, w))
        fits = others and -others[0][0] >= ratio * n
        forms[word] = others[0][1] if fits else None
        out[word] = [forms[word], n, len(others), -others[0][0] if fits else None]
    for word, row in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        row.insert(1, root)
    return {w: tuple(row) for w, row in out.items()}


def test_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    names = (str(rng.choice(["", "beginning"])) + "".join(rng.choice(list("abé"), rng.integers(1, 6))) + str(rng.choice(["", "", "endings"])) for _ in range(700))
    counts = {name: int(10 ** rng.uniform(0, 5)) for name in names}
    counts |= {"letter" * 300: 500, "letter" * 300 + "s": 3, "llama": 5, "lama": 50, "lllama": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    rows = spelling_variants(words, ratio=3).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain_variants(counts, 3)


def test_words_of_documents(spark, docs):
    texts = [(1, "Straßen straßen STRASSEN"), (1, "Straßen×x"), (2, "naïveté, naïveté"), (3, "中naïveté中"), (None, "naïveté"), (4, None), (5, "")]
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(texts, "doc_id long, text string"))
    want = Counter()
    for doc_id, text in rows.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            want[run if mark % 3 else run[: mark % len(run)] + run[mark % len(run) + 1 :]] += 1
    assert dict(count_words(rows, 5, 2, damage_every=3).collect()) == {w: n for w, n in want.items() if len(w) >= 5 and n > 1}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0


def test_sample_equals_plain_weights(spark, docs, monkeypatch):
    monkeypatch.setattr("airlake.llm.importance_sample.SEGMENT_ROWS", 9)  # so that rows are dealt over many segments
    many = [(i // 2, " ".join(f"w{i * k % 50}" for k in range(i % 60)), "a", 0, "x") for i in range(300)]
    rows = docs.unionAll(spark.createDataFrame(many + many[50:90] * 3, docs.schema)).repartition(6)
    target = spark.createDataFrame([("w1 w2, The river w1",), (None,), ("",)], "text string")

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 100 for k in (1, 2) for i in range(len(words) - k + 1)]

    own = [(r.doc_id, *features(r.text)) for r in rows.collect()]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for r in target.collect() for b in features(r.text)[1])
    all_s, all_t = sum(s.values()) + 100, sum(t.values()) + 100
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(100)]
    want, order = Counter(), []
    for doc_id, n_words, found in own:
        share = (int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        want[doc_id, len(found), weight, score] += 1
        if n_words >= 20:
            order.append((-score, doc_id is None, doc_id))
    out = importance_sample(rows, target, 0.3, 20, longest=2, buckets=100, seed=7).collect()
    assert Counter((r.id, r.n_features, r.weight, r.score) for r in out) == want
    drawn = sorted((r for r in out if r["rank"]), key=lambda r: r["rank"])
    wanted = int(Fraction("0.3") * len(order))
    assert [r["rank"] for r in drawn] == list(range(1, wanted + 1))
    assert [(-r.score, r.id is None, r.id) for r in drawn] == sorted(order, key=lambda k: (k[0], k[1], k[2] or 0))[:wanted]
    assert importance_sample(docs.limit(0), target).count() == 0 and importance_sample(docs, target.limit(0)).count() == docs.count()
