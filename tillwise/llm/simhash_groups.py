"""Groups of documents with nearly equal SimHash fingerprints, found by covering locality-sensitive hashing.

Seven bit masks cover all ways in which two fingerprints can differ in up to two
bits: some mask leaves out both bits, so such a pair falls into one bucket of
that mask's table.  Inside a bucket no pairs are written out.  Two fingerprints
differ in at most two bits exactly if some value differs from each of them in at
most one, so every fingerprint with company is filed under such values, at most
65 of them, and those that meet there are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.near_duplicates import components
from tillwise.llm.storage import join_spread, stored
from tillwise.llm.text_arrays import words_in_pieces

SEED = 42
#: Upper-case ASCII letters become lower-case, and the six kinds of white space become spaces.
_TEXT = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
#: The bits that are set in each byte value.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def covering_masks() -> np.ndarray:
    """Masks of 64 bits such that any two bits are both left out by at least one mask.

    Bit ``i`` has one of the seven labels 1 to 7, seen as vectors of three bits.
    Mask ``v`` tests the bits whose label has an odd number of bits in common
    with ``v``.  For any two labels some ``v`` in 1 to 7 is orthogonal to both.
    """
    labels = np.arange(64) % 7 + 1
    tested = np.bitwise_count(labels & np.arange(1, 8)[:, None]) % 2 == 1
    return (tested.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of the hashes of all runs of ``words`` words; of the whole sequence if it is shorter, 0 without words."""
    counts, total, last = np.zeros(8 * 256, np.int64), 0, []

    def add(shingles: Iterator[bytes]) -> int:
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        counts[:] += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(), minlength=2048)
        return len(hashes)

    for piece in words_in_pieces(text, _TEXT):
        last += piece
        if len(last) >= words:
            total += add(map(b" ".join, zip(*(last[k:] for k in range(words)), strict=False)))
            last = last[len(last) - words + 1 :]
    if not total and last:
        total = add(iter([b" ".join(last)]))
    ones = counts.reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (64 bits, as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t or b"", words) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bits_with_company(prints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``free``: the bits that a mask leaves out in whose table the fingerprint shares a bucket.

    The tables are sorted, so that company stands side by side; buckets of any
    size are spread over tasks.  Where a batch begins or ends company is assumed,
    which costs a little work later and changes no result.
    """
    masks = covering_masks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bucket, table = batch["bucket"].to_numpy(), batch["number"].to_numpy()
            same = np.r_[True, (bucket[1:] == bucket[:-1]) & (table[1:] == table[:-1]), True]
            shared = np.flatnonzero(same[1:] | same[:-1])
            free = ~masks[table[shared]]
            yield pa.RecordBatch.from_arrays([batch["fingerprint"].take(pa.array(shared)), pa.array(free.view(np.int64))], ["fingerprint", "free"])

    buckets = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(int(m))) for m in masks.view(np.int64)))
    order = ["number", "bucket", "fingerprint"]
    tables = prints.select("fingerprint", F.posexplode(buckets).alias("number", "bucket"))
    found = tables.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "fingerprint long, free long")
    return found.groupBy("fingerprint").agg(F.bit_or("free").alias("free"))


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that join all different fingerprints at most two bits apart, directly or through others."""
    near = F.expr("transform(filter(sequence(0, 63), i -> getbit(free, i) = 1), i -> fingerprint ^ shiftleft(1L, i))")
    filed = bits_with_company(prints).select("fingerprint", F.explode(F.concat(F.array("fingerprint"), near)).alias("value"))
    met = filed.groupBy("value").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)  # at most 65
    return met.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")


def simhash_components(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``fingerprint`` is 16 hexadecimal digits.  Documents whose fingerprints
    differ in at most two bits are linked, and ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Null texts count as empty and have the
    fingerprint zero, which links like any other.  Rows with a null ``doc_id``
    keep it, and never name a component unless it has no other rows.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "prints")
    # The hash of one long is one-to-one; it puts the nodes in random order, which joins long chains in few rounds.
    edges = links(prints).select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    roots = components(edges)
    known = stored(prints.withColumn("node", F.xxhash64("fingerprint")).join(roots, "node", "left").select(
        "fingerprint", "first", "copies", F.coalesce("root", "node").alias("root")), "known")
    heads = stored(known.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")), "heads")
    owners = stored(join_spread(known.select("fingerprint", "copies", "root"), heads, ["root"], "n").drop("root"), "owners")
    return join_spread(rows, owners, ["fingerprint"], "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
