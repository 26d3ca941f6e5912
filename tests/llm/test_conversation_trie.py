"""The tree of shared beginnings against one built from written-out conversations."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import conversation_trie as trie

EMPTY = hashlib.sha256(b"").hexdigest()


def heads(c):
    return zlib.crc32(str(c).encode()) % 9


def plain_trie(turns):
    """Nodes as tuples, from whole rebuilt conversations."""
    own = {}
    for c, turn, role, text in turns:
        own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(t)] for c, t in own.items()}
    full = {c: tuple(own.get(c - c % 5, [])[: heads(c)] + t[heads(c) :]) for c, t in own.items()}
    members = {}
    for c, t in full.items():
        for d in range(len(t) + 1):
            members.setdefault(t[:d], []).append(c)
    below = {n: [0, 0, 0] for n in members}  # children, leaves, saved
    for n, m in members.items():
        leaf = all(len(full[c]) == len(n) for c in m)
        below[n[:-1]][0] += bool(n)
        for d in range(len(n) + 1):
            below[n[:d]][1] += leaf
            below[n[:d]][2] += (len(m) - 1) * len(n[-1][1].encode()) if n else 0
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), *below[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if full[c] == n).encode()).hexdigest()) for n, m in members.items()}


def found(turns):
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(5))
    return trie.conversation_trie(turns, base, F.crc32(F.col("conv_id").cast("string")) % 9, 8)


@pytest.mark.parametrize("block", [10_000, 3])
def test_tree_equals_one_of_written_out_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10 * block)
    rng = random.Random(2)
    turns = []  # made-up turns of few different words, so that many beginnings are shared
    for c in rng.sample(range(400), 250):
        texts = [rng.choice(["hi", "why", "né", None]) for _ in range(rng.choice([1, 2, 5, 12]))]
        turns += [(c, t if t or rng.random() < 0.8 else None, rng.choice(["user", None]), x) for t, x in enumerate(texts)]
    turns += [(c, t, "user", f"long {t}") for c in (500, 501) for t in range(200)]
    turns += [(7, 1, "user", "hi"), (7, 1, "user", "hi"), (7, 1, "tool", "hi")]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1))
    got = [tuple(r) for r in found(table).collect()]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == plain_trie(turns)


def test_rows_without_conversation_and_empty_tables(spark):
    table = spark.createDataFrame([(None, 0, "user", "x"), (4, None, None, None)], "conv_id long, turn int, role string, text string")
    assert found(table.where("conv_id IS NULL")).count() == 0
    assert {tuple(r) for r in found(table).collect()} == plain_trie([(4, None, None, None)])


def test_products_can_be_joined_and_divided():
    rng = np.random.default_rng(1)
    a, b = (trie.turn_maps(rng.integers(0, 2**64, (50, 2), np.uint64)) for _ in range(2))
    assert (trie.joined(trie.joined(a, b), trie.inverse(b)) == a).all()
    assert (trie.joined(trie.inverse(a), trie.joined(a, b)) == b).all()
