"""Near-duplicate classes: a Jaccard join of word n-grams through banded MinHash LSH.

Each text's MinHash values are dealt to trees, and texts whose values agree on a
tree's prefix meet in a bucket.  The prefix is as long as the target recall
allows.  In a bucket every text is compared with one leader first, loosely, which
gathers possible partners into clouds without writing out pairs.  Texts so far
from the leader that it may miss a partner of theirs are compared with each
other.  Inside a cloud all pairs are then compared exactly.  Both comparisons of
all pairs run in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from tillwise.llm.storage import filter_by_keys, row_key, small_batches, stored
from tillwise.llm.text_arrays import add_from_texts, chunks, mix, word_hashes

TILE = 2000
#: How far under the threshold an estimated similarity still counts: for a pair itself, and for a text and its bucket's leader.
NOISE, LOOSE = 0.1, 0.3


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 16) -> int:
    """Longest prefix at which a pair at ``threshold`` still shares one with probability ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different shingles (32-bit hashes) of each text, and where each text's begin.

    A text with fewer than ``words`` words has one shingle of all of them; a text without words has none.
    """
    hashes, starts = word_hashes(texts)
    sizes = np.diff(starts)
    n = np.where(sizes > 0, np.maximum(1, sizes - words + 1), 0)
    owner = np.repeat(np.arange(len(texts)), n)
    first = np.repeat(starts[:-1] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
    value, ends = np.zeros(len(first), np.uint64), np.repeat(starts[1:], n)
    for k in range(words):
        there = first + k < ends
        value = value * np.uint64(0x100000001B3) + np.where(there, hashes[np.minimum(first + k, max(0, len(hashes) - 1))] if len(hashes) else 0, 0).astype(np.uint64)
    keyed = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (mix(value) >> np.uint64(32)))
    return keyed.astype(np.uint32), np.searchsorted(keyed >> np.uint64(32), np.arange(len(texts) + 1))


def sketches(docs: DataFrame, trees: int, length: int, words: int) -> DataFrame:
    """Replace ``text`` by ``node`` (hash of the shingle set; null without words), ``keys`` (a bucket per tree), ``mins`` and ``shingles``."""
    random = np.random.default_rng(11)
    factors = random.integers(1 << 30, 1 << 32, trees * length).astype(np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, trees * length).astype(np.uint32)

    def sketch(texts: list[str | None]) -> tuple[list, list, list, list]:
        out: tuple[list, list, list, list] = ([], [], [], [])
        plain = [t or "" for t in texts]
        for part in chunks(plain):
            values, starts = shingle_sets(plain[part], words)
            full = np.flatnonzero(np.diff(starts))
            mins = np.zeros((len(starts) - 1, trees * length), np.uint32)
            if len(full):
                mixed = mix(values.astype(np.uint64) + np.uint64(1))
                short = (mixed >> np.uint64(32)).astype(np.uint32)
                for k, (a, b) in enumerate(zip(factors, shifts, strict=True)):
                    mins[full, k] = np.minimum.reduceat(short * a + b, starts[full])
                sums = np.zeros(len(starts) - 1, np.uint64)
                sums[full] = np.add.reduceat(mix(mixed), starts[full])
            keys = np.zeros((len(mins), trees), np.uint64)
            for k in range(length):
                keys = mix(keys * np.uint64(31) + mins.reshape(len(mins), trees, length)[:, :, k] + np.arange(trees, dtype=np.uint64))
            some = np.diff(starts) > 0
            out[0].extend(int(s) if x else None for s, x in zip(sums.view(np.int64) if len(full) else some, some, strict=True))
            out[1].extend(k if x else None for k, x in zip(keys.view(np.int64), some, strict=True))
            out[2].extend(m.tobytes() if x else None for m, x in zip(mins.astype(np.uint8), some, strict=True))
            out[3].extend(values[a:b].tobytes() if b > a else None for a, b in zip(starts, starts[1:], strict=False))
        return out

    return add_from_texts(docs, {"node": LongType(), "keys": ArrayType(LongType()), "mins": BinaryType(), "shingles": BinaryType()}, sketch, keep_text=False)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges ``a``, ``b``: equal roots where a path leads.

    Each round moves every node to its smallest neighbour and keeps the edges
    that still join different ones, so the graph shrinks quickly.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "moves")
        nodes = stored(nodes.join(moves.withColumnRenamed("a", "root"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")), "roots")
        edges = stored(edges.join(moves, "a").select("b", F.col("to").alias("x")).join(moves.withColumnRenamed("a", "b"), "b").select(
            F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).where("a <> b").distinct(), "edges")
    return nodes


def tiles(members: DataFrame) -> DataFrame:
    """``members`` (``node``, ``cloud``) dealt to tiles so that any two of a cloud meet in one; small clouds share a tile.

    A tile is what has equal ``alone``, ``bin``, ``i`` and ``j``.
    """
    counted = members.groupBy("cloud").agg(F.ceil(F.count("*") / TILE).alias("blocks"))
    bins = max(1, members.count() // TILE)
    alone = F.col("blocks") == 1
    return (members.join(counted, "cloud").withColumn("block", F.when(alone, 0).otherwise(F.pmod(F.xxhash64("node"), "blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("node", "cloud", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    F.when(alone, F.pmod(F.xxhash64("cloud"), F.lit(bins))).otherwise(F.col("cloud")).alias("bin"), alone.alias("alone")))


def _labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places the smallest that the links ``a``, ``b`` (in both directions) lead to."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _resemble(least: float):
    def resemble(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the texts of a tile that share a bucket and whose estimated similarity is at least ``least``."""
        rows = rows.sort_values(["cloud", "block"], ignore_index=True)
        signs = np.frombuffer(b"".join(rows["mins"]), np.uint8).reshape(len(rows), -1)
        cloud, first = rows["cloud"].to_numpy(), np.arange(1, len(rows) + 1)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:
            first = np.maximum(first, np.searchsorted(rows["block"], rows["j"].iloc[0]))
        left, right = [], []
        for i, (begin, end) in enumerate(zip(first, np.searchsorted(cloud, cloud, "right"), strict=True)):
            if begin < end:
                near = begin + np.flatnonzero((signs[begin:end] == signs[i]).mean(axis=1) >= least)
                left.append(np.full(len(near), i))
                right.append(near)
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
        node = rows["node"].to_numpy()
        found = pd.DataFrame({"a": node, "b": node[_labels(np.r_[a, b], np.r_[b, a], len(rows))]})
        return found[found["a"] != found["b"]]

    return resemble


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Exact links between all texts of a tile, counted with an inverted list of shingles for each cloud."""
        sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
        sizes, owner = np.array([len(x) for x in sets]), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        cloud, block, copies = (rows[c].to_numpy() for c in ("cloud", "block", "copies"))
        keys = mix(np.concatenate(sets).astype(np.uint64) + mix(cloud.astype(np.int64).view(np.uint64))[owner])
        order = np.argsort(keys, kind="stable")
        _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        begin, by_key = np.r_[0, np.cumsum(counts)[:-1]], owner[order]
        ends, across = np.cumsum(sizes), rows["i"].iloc[0] != rows["j"].iloc[0]
        links, left, right = np.zeros(len(sets), np.int64), [], []
        for i, end in enumerate(ends):
            mine = place[end - sizes[i] : end]
            n = counts[mine]
            at = np.repeat(begin[mine] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            shared = np.bincount(by_key[at], minlength=len(sets))
            near = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
            near[i] = False
            if across:
                near &= block != block[i]
            partners = np.flatnonzero(near)
            links[i] = copies[partners].sum()
            left.append(np.full(len(partners), i))
            right.append(partners)
        label = _labels(np.concatenate(left), np.concatenate(right), len(sets))
        return pd.DataFrame({"node": rows["node"], "root": rows["node"].to_numpy()[label], "links": links})

    return compare


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5, trees: int = 32, recall: float = 0.999) -> DataFrame:
    """``doc_id, class_id, links, row_key, class_key`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``threshold``; a class is what links join, named by its
    smallest ``doc_id``, and ``class_key`` is the :func:`row_key` of that row.
    ``links`` counts the linked documents, copies included.  Texts that are null
    or have no words stand alone.  Equal texts are compared once.
    """
    length = prefix_length(threshold, trees, recall)
    with small_batches(docs.sparkSession):
        rows = stored(sketches(docs.select("doc_id", "text", row_key().alias("row_key")), trees, length, words)
                      .withColumn("row", F.monotonically_increasing_id()), "sketches")
    nodes = stored(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("row").alias("row"), F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("first")), "nodes")
    buckets = rows.where("node IS NOT NULL").select("node", F.explode("keys").alias("key"))
    leaders = buckets.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("key", "node").alias("h"), "node"))["node"].alias("leader"), F.min("node").alias("low"), F.max("node").alias("high"))
    led = leaders.where("low <> high").select("key", "leader")
    pairs = stored(buckets.join(led, "key").where("node <> leader").groupBy("node", "leader").agg(F.collect_set("key").alias("keys")), "pairs")
    needed = pairs.select(F.explode(F.array("node", "leader")).alias("node")).distinct()
    # One row of each text that has company; its sketch is read where it lies.
    signs = filter_by_keys(rows.select("row", "node", "mins", "shingles"), stored(nodes.join(needed, "node", "left_semi").select("row"), "needed"), "row", keep=True)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("mins", "others"))
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["keys"], pa.array((a == b).mean(axis=1))], ["a", "b", "keys", "similar"])

    led = stored(pairs.join(signs.select("node", "mins"), "node").withColumnRenamed("node", "a")
                 .join(signs.select(F.col("node").alias("leader"), F.col("mins").alias("others")), "leader").withColumnRenamed("leader", "b")
                 .mapInArrow(estimate, "a long, b long, keys array<long>, similar double"), "led")
    # Estimated distances obey the triangle inequality: a text this near to its leader has all its partners in the leader's cloud.
    far = led.where(F.col("similar") < 1 - (LOOSE - NOISE)).select(F.col("a").alias("node"), F.explode("keys").alias("cloud"))
    several = far.groupBy("cloud").agg(F.count("*").alias("n")).where("n > 1").select("cloud")
    missed = (tiles(stored(far.join(several, "cloud"), "far")).join(signs.select("node", "mins"), "node")
              .groupBy("alone", "bin", "i", "j").applyInPandas(_resemble(threshold - NOISE), "a long, b long"))
    clouds = components(led.where(F.col("similar") >= threshold - LOOSE).select("a", "b").unionByName(missed))
    linked = stored(tiles(clouds.withColumnRenamed("root", "cloud")).join(nodes.select("node", "copies"), "node").join(signs.select("node", "shingles"), "node")
                    .groupBy("alone", "bin", "i", "j").applyInPandas(_compare(threshold), "node long, root long, links long"), "linked")
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (nodes.join(roots, "node", "left").join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .select("node", "copies", "first", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links")))
    known = stored(known, "known")
    heads = known.groupBy("root").agg(F.min("first").alias("head"))
    classes = known.join(heads, "root").select("node", "head", (F.col("links") + F.col("copies") - 1).alias("links"))
    return rows.select("doc_id", "row_key", "node").join(classes, "node", "left").select(
        "doc_id", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), "row_key", F.coalesce("head.row_key", "row_key").alias("class_key"))
