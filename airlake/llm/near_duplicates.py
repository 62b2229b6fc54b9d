"""Near-duplicate documents by SimHash, with every pair within a few bits found.

Fingerprints within ``radius`` bits must agree on one of ``radius + 1`` blocks
of bits. There is one vantage-point partition per block: its shards hold the
fingerprints with one value of the block and a range of Hamming distances to a
vantage point. By the triangle inequality, fingerprints within ``radius`` of
each other have distances at most ``radius`` apart, so a fingerprint near the
upper end of its range also queries the next shard, and no other. Inside a
shard the same bound prunes what is compared.

Each shard reports a spanning forest of its links, never all pairs. Rounds of
star contraction join the forests to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import new_folder, scan

BITS = 64
# Distances to the vantage point that one shard spans.
RING = 4
# Fingerprints in one comparing task; larger shards are compared part by part.
SHARD_ROWS = 20_000
VANTAGE = 0x5555_3333_0F0F_00FF

# Entry b has bit k of b in byte k, so up to 255 entries add up without a carry.
SPREAD = np.array([sum((b >> k & 1) << 8 * k for k in range(8)) for b in range(256)], np.uint64)


def simhash(text: str, shingle_words: int, seed: int = 42) -> int:
    """The fingerprint of a text.

    A-Z count as lower case; words are divided by ASCII white space. A bit is
    set if over half the shingles' hashes have it. A text with fewer words than
    a shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle_words, len(words)) - 1
    pairs = zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in pairs), np.uint64, len(words) - span)
    sums = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        spread = SPREAD[hashes[at : at + 255 * 256].astype("<u8").view(np.uint8).reshape(-1, 8)]
        sums += np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0).view(np.uint8).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sums > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, row_id: Column, shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of every row; null counts as empty.

    They are written to the shared folder, so texts are read once.
    """
    rows = docs.select(row_id.alias("id"), F.col(text_col).alias("text"))
    schema, path = f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long", new_folder(docs.sparkSession, "fingerprints")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py() or "", shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows.mapInArrow(hash_texts, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the components of linked positions; each label is its component's least position."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (nearer := labels[labels])).any():
            labels = nearer


def link_shards(shard: np.ndarray, ring: np.ndarray, prints: np.ndarray, radius: int, most_pairs: int = 1 << 22) -> np.ndarray:
    """For each row, a row of the same shard that it is linked to, directly or over others.

    Rows are ordered by shard and ``ring``, the distance to the vantage point.
    """
    n, labels = len(prints), np.arange(len(prints))
    place = np.cumsum(np.diff(shard, prepend=shard[:1]) != 0) * 4 * BITS + ring
    partners = np.searchsorted(place, place + radius, "right") - np.arange(n) - 1
    total = np.cumsum(partners)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + most_pairs, "right")))
        count = partners[first:last]
        left = np.repeat(np.arange(first, last), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        near = np.bitwise_count(prints[left] ^ prints[right]) <= radius
        labels = merge_labels(labels, left[near], right[near])
        first = last
    return labels


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``radius`` bits of each other.

    ``distinct`` holds each fingerprint once.
    """
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < 63 else -1)) for a, b in zip(edges, edges[1:], strict=False)]
    ring = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(VANTAGE)))
    placed = distinct.select("fingerprint", ring.cast("int").alias("ring"), F.posexplode(F.array(*blocks)).alias("block", "value"))
    own = F.floor(F.col("ring") / RING)
    reached = F.floor((F.col("ring") + radius) / RING)
    members = placed.select("fingerprint", "ring", F.explode(F.sequence(own, reached)).alias("range"), "block", "value")
    members = members.select("fingerprint", "ring", F.xxhash64("block", "value", "range").alias("shard"))

    large = members.groupBy("shard").agg(F.count("*").alias("rows")).where(F.col("rows") > SHARD_ROWS)
    large = large.select("shard", F.ceil(F.col("rows") / SHARD_ROWS).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    mine, other = F.pmod(F.xxhash64("fingerprint"), F.col("parts")), F.col("other")
    dealt = members.join(large, "shard", "left").withColumn("parts", parts)
    dealt = dealt.select("*", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("fingerprint", "ring", F.xxhash64("shard", F.least("mine", other), F.greatest("mine", other)).alias("shard"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def linked(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            shard, ring, prints = rows
            roots = link_shards(shard, ring, prints.view(np.uint64), radius)
            joined = roots != np.arange(len(roots))
            return pa.RecordBatch.from_arrays([pa.array(prints[joined]), pa.array(prints[roots[joined]])], ["a", "b"])

        for batch in batches:
            held.append(tuple(batch.column(c).to_numpy() for c in ("shard", "ring", "fingerprint")))
            if sum(len(h[0]) for h in held) < 1 << 17:
                continue
            rows = tuple(map(np.concatenate, zip(*held, strict=True)))
            open_from = int(np.searchsorted(rows[0], rows[0][-1]))  # the last shard may go on
            if open_from:
                yield linked(tuple(r[:open_from] for r in rows))
            held = [tuple(r[open_from:] for r in rows)]
        if held:
            yield linked(tuple(map(np.concatenate, zip(*held, strict=True))))

    sorted_shards = dealt.repartition("shard").sortWithinPartitions("shard", "ring")
    return sorted_shards.mapInArrow(link, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's least node, for every node of ``links`` (``a``, ``b``).

    Alternates the two star operations: neighbours above a node, then those
    below it, are tied to the least neighbour, until nothing changes. Each
    round goes to the shared folder, so a lost executor costs one round.
    """
    spark = links.sparkSession

    def tied(pairs: DataFrame, kept: str) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m"))
        out = pairs.join(least, "u")
        if kept == "above":
            return out.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return out.select(F.explode(F.array(F.struct(F.col("v").alias("a"), F.col("m").alias("b")), F.struct(F.col("u").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_folder(spark, "components")
        pairs.where("a != b").distinct().write.parquet(path)
        back = spark.read.schema("a long, b long").parquet(path)
        return back, tuple(back.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now, mark = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        after = tied(both, "above").where("a != b").distinct()
        after = tied(after.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "below")
        before, (now, mark) = mark, stored(after)
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the least id that links reach. Null texts count as
    empty, and texts without words are copies of each other. Repeated rows get
    the same component. An empty table gives no rows.
    """
    return with_components(fingerprints(docs, F.col(id_col).cast("long"), shingle_words, text_col), radius)


def with_components(printed: DataFrame, radius: int) -> DataFrame:
    """``printed`` (``id``, ``fingerprint``) with ``component_id``; ids are of any type that has an order."""
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    roots = connected(near_links(distinct.select("fingerprint"), radius))
    linked = distinct.select("fingerprint", "least").join(roots.union(roots.select("root", "root").distinct()).toDF("fingerprint", "root"), "fingerprint")
    least = linked.groupBy("root").agg(F.min("least").alias("component"))
    # Only groups of several rows need the join; any other row is its own component.
    grouped = linked.join(least, "root").select("fingerprint", "component")
    copies = distinct.where("rows > 1").select("fingerprint", F.col("least").alias("component")).join(grouped.select("fingerprint"), "fingerprint", "left_anti")
    return printed.join(grouped.unionAll(copies), "fingerprint", "left").select("id", "fingerprint", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, that of least id.

    Documents without an id come last. Rows are told apart by all their
    columns, so others that share the id of a copy stay, and of rows that are
    equal in every column one does.

    The documents pass through one exchange at every size: were the list of
    copies sent to all executors while it is short, the need for disk would jump
    once it no longer is.
    """
    spark, path = docs.sparkSession, new_folder(docs.sparkSession, "copies")
    # Hashes pass over nulls, so where the nulls are counts too.
    values = [v for c in docs.columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    own = F.col(id_col).cast("long")
    key = F.struct(own.isNull().alias("no_id"), F.coalesce(own, F.lit(0)).alias("id"), F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
    groups = with_components(fingerprints(docs, key, shingle_words, text_col), radius)
    counted = groups.groupBy("id", (F.col("id") == F.col("component_id")).alias("first")).count()
    counted.where("not first or count > 1").select("id.a", "id.b", "first").write.parquet(path)
    found = spark.read.schema("a long, b long, first boolean").parquet(path).hint("merge")

    keyed = docs.select(F.struct("*").alias("row"), key["a"].alias("a"), key["b"].alias("b"))
    single = keyed.join(found, ["a", "b"], "left_anti")
    repeated = keyed.join(found.where("first").hint("merge"), ["a", "b"], "left_semi").groupBy("a", "b").agg(F.first("row").alias("row"))
    return single.select("row.*").unionAll(repeated.select("row.*"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(scan(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
