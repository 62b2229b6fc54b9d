"""Credentials in text: fixed patterns, and strings that context can't explain.

Patterns find assignments of passwords and tokens, cloud access keys and long
hexadecimal runs. Beyond them, any string of 12 characters or more near a word that announces a
secret is a candidate. Zstandard compresses its surroundings with and without
it, primed with ordinary words and identifiers; names and paths cost few more bytes,
random keys nearly their whole length. What a candidate shares with its
surroundings is blanked there first, so copies of a key don't explain each
other. Wherever else the value of a secret stands in the text, it is one too.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import scan

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Words that announce a secret, and the strings that may be one.
ANNOUNCED = re.compile(r"password|passwd|passphrase|secret|token|api[_-]?key|private[_-]?key|access[_-]?key|credential|authorization|bearer", re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{12,}")
# The fewest characters of a value, and of a run that counts as a copy.
LEAST = 12

# Words that identifiers in source code and configuration are made of.
IDENTIFIER_WORDS = (
    "access account address admin api application array auth authorization backend base bearer boolean bucket buffer build cache callback "
    "certificate class client code column config connection const context control credential data database debug default delete description "
    "development document domain element email enabled endpoint environment error example expires false file filter format function get global group "
    "handler hash header host id import index input instance integer interface internal item key language length level list local location log login "
    "manager map message method model module name network node null number object option output package parameter parent password path pattern port "
    "position private process production profile project property protocol provider public query queue random read record region register remote "
    "request resource response result return role schema scope script secret security select server service session set source start state static "
    "status storage string table target template test text thread time timeout token true type update upload url user username value variable "
    "version window write"
).split()

# Long words of ordinary text, whose parts most others share.
LONG_WORDS = (
    "accessibility accommodation accomplishments accountability acknowledgement administrators advertisements alphabetical alternatively "
    "announcements anniversary appropriately approximately architecture arrangements assignments associations automatically availability "
    "backwards-compatible bibliography characteristics circumstances collaboration combinations commercial communications comparisons compatibility "
    "compilation completely comprehensive concatenation concentration conditionally confidentiality congratulations consequences considerably "
    "constraints constructor contributions conventional conversations corresponding cryptographic demonstration dependencies descriptions "
    "destination determination developments differences disappointed discussions distinguished distribution documentation effectiveness "
    "electronically encyclopedia enhancements entertainment environmental equivalently establishment everything exceptionally experimental "
    "explanations extraordinary fundamentally generalization governmental headquarters hexadecimal identification immediately implementation "
    "improvements incorporated independently individually industrial inheritance initialization installation institutions instructions intellectual "
    "international interpretation introduction investigation knowledgeable limitations manufacturers mathematical measurements microprocessor "
    "modifications multiplication neighbourhood nevertheless normalization notifications occasionally opportunities organizations parliamentary "
    "participants particularly performance permissions perspective philosophical photographers possibilities practically precautions preferences "
    "presentation previously probabilities professional programming pronunciation psychological publications qualifications questionable "
    "recommendations reconstruction registration relationships representatives requirements responsibilities restrictions revolutionary "
    "satisfaction scholarship significantly simultaneously sophisticated specifications straightforward strengthening subsequently substitution "
    "successfully sufficiently surroundings synchronization technological temporarily throughout traditional transactions transformation "
    "transportation unavailable uncomfortable understanding undocumented unfortunately universities unnecessarily vulnerabilities whatsoever "
    "withdrawal worldwide"
)
# Stands before short surroundings: in a few bytes alone, any word would seem novel.
PLAIN_TEXT = (
    "When the old boat came into the quiet harbour, nobody on the quay knew where it had been. Five men jumped off, tied it up and walked away; "
    "just one of them looked back. He was very young, and his hat was too big. Do you think we could ask him what he saw? It is 10 or 20 miles to "
    "the next village, by the way."
)


def identifier_dictionary(words: list[str]) -> bytes:
    """Long words, and identifiers in the usual spellings, as a raw compression dictionary."""
    pairs = list(zip(words, words[1:] + words[:1], strict=True))
    forms = [f"{a}_{b} {a}{b.title()} {a}-{b}.{a} {a.upper()}_{b.upper()} {a.title()}{b.title()}/{a}" for a, b in pairs]
    return " ".join([LONG_WORDS, *forms, "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]).encode()


def without_copies(text: str, value: str) -> str:
    """``text`` with blanks for every run of ``LEAST`` characters or more that ``value`` holds too."""
    runs = {value[i : i + LEAST] for i in range(len(value) - LEAST + 1)}
    out, done = [], 0
    for at in range(len(text) - LEAST + 1):
        if text[at : at + LEAST] in runs:
            first = max(at, done)
            out += [text[done:first], " " * (at + LEAST - first)]
            done = at + LEAST
    return "".join([*out, text[done:]])


class NoveltyMeter:
    """Compressed bytes that a string adds to its surroundings.

    For short strings the figure depends on where the surroundings happen to
    end, so it is the mean over three widths.
    """

    def __init__(self, dictionary: bytes):
        own = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=19, dict_data=own, write_checksum=False, write_content_size=False).compress

    def added_bytes(self, text: str, start: int, end: int, around: int) -> float:
        value, more = text[start:end], LEAST - 1  # a copy may reach over the edge
        before = PLAIN_TEXT + without_copies(text[max(0, start - around - more) : start], value)[-around:]
        after = without_copies(text[end : end + around + more], value)[:around]
        widths = (around, around * 3 // 4, around // 2)
        size = lambda middle, n: len(self._compress((before[-n:] + middle + after[:n]).encode()))
        return sum(size(value, n) - size("", n) for n in widths) / len(widths)


def find_copies(text: str, values: set[str]) -> list[tuple[int, int]]:
    """Start and end of each run of text that copies of ``values`` cover.

    Punctuation at a value's ends may belong to the sentence around it, and a
    name with an equals sign may precede it, so copies without them count too.
    """
    bare = {v: v.strip("=.~/_-") for v in values}
    wanted = {b if len(b) >= LEAST else v for v, b in bare.items() if b}
    wanted |= {part for v in wanted if len(part := v.rpartition("=")[2]) >= LEAST}
    sizes: dict[str, set[int]] = {}
    for value in wanted:
        sizes.setdefault(value[:LEAST], set()).add(len(value))
    runs: list[tuple[int, int]] = []
    for at in range(len(text) - LEAST + 1 if wanted else 0):
        if head := sizes.get(text[at : at + LEAST]):
            end = max((at + size for size in head if text[at : at + size] in wanted), default=at)
            if runs and at < runs[-1][1]:
                runs[-1] = runs[-1][0], max(end, runs[-1][1])
            elif end > at:
                runs.append((at, end))
    return runs


def joined_runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap as one."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start < runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def announced_strings(text: str, reach: int) -> Iterator[tuple[int, int]]:
    """Start and end of each string that may be a secret within ``reach`` characters after an announcing word.

    A string that holds announcing words itself counts from behind the last one.
    The strings and words are each found once, so long texts take no longer for their length.
    """
    strings = [m.span() for m in CANDIDATE.finditer(text)]
    ends = [m.end() for m in ANNOUNCED.finditer(text)] if strings else []
    first, seen = 0, set()
    for word_end, next_end in pairwise([*ends, len(text) + 1]):
        while first < len(strings) and strings[first][1] <= word_end:
            first += 1
        k = first
        while k < len(strings) and strings[k][0] <= word_end + reach:
            start, end = max(strings[k][0], word_end), strings[k][1]
            if end - start >= LEAST and start not in seen and not start < next_end <= end:
                seen.add(start)
                yield start, end
            k += 1


def find_secrets(text: str, meter: NoveltyMeter, around: int = 256, reach: int = 48, least_share: float = 0.6, least_of_letters: float = 0.7) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and added bytes of each secret; spans in code points.

    A string within ``reach`` characters after an announcing word is ``novel``
    if it overlaps no pattern's span, holds letters, and adds at least
    ``least_share`` compressed bytes a character, or ``least_of_letters`` if it
    holds no digits, as long words do. So is every further copy of an assigned
    or novel value, wherever it stands.
    """
    assigned = [m for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST]
    spans = [("assign", m.start(), m.end()) for m in assigned]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    taken = joined_runs([s[1:] for s in spans])
    values = {m[2] for m in assigned}
    for start, end in announced_strings(text, reach):
        value, before = text[start:end], bisect_right(taken, (end - 1, len(text) + 1))
        if before and taken[before - 1][1] > start or not any(map(str.isalpha, value)):
            continue
        share = least_share if any(map(str.isdigit, value)) else least_of_letters
        if meter.added_bytes(text, start, end, around) >= share * (end - start):
            spans.append(("novel", start, end))
            values.add(value)
    known, reached = sorted((s[1:] for s in spans), reverse=True), 0
    for start, end in find_copies(text, values):
        while known and known[-1][0] <= start:
            reached = max(reached, known.pop()[1])
        if end > reached:
            spans.append(("novel", start, end))
    return sorted(((k, a, b, round(meter.added_bytes(text, a, b, around))) for k, a, b in spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dictionary: bytes | None = None) -> DataFrame:
    """``id_col`` and ``spans`` of every whole text, in order of start.

    A span has ``kind``, ``start``, ``end`` (exclusive, in code points) and
    ``added_bytes``. Null and empty texts have none; repeated rows stay.
    """
    identifiers = dictionary or identifier_dictionary(IDENTIFIER_WORDS)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"key {kind}, spans array<struct<kind:string,start:long,end:long,added_bytes:long>>"
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added_bytes", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(identifiers)
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "added_bytes"), s, strict=True)) for s in find_secrets(t, meter)] if t else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, found)], ["key", "spans"])

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, schema).withColumnRenamed("key", id_col)


def redact(text: str, spans: list[tuple[str, int, int, int]], mark: str = "[secret]") -> str:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for _, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", dictionary: bytes | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced by ``[secret]``; null texts stay null."""
    identifiers = dictionary or identifier_dictionary(IDENTIFIER_WORDS)
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(identifiers)
        for batch in batches:
            texts = [t and redact(t, find_secrets(t, meter)) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(clean, docs.schema)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by pattern, a digest of the patterns' spans, all spans."""
    found = secret_spans(scan(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_written(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
