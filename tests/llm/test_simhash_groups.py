"""Fingerprints and their groups against a plain computation over all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillwise.llm.simhash_groups import covering_masks, links, simhash_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints):
    """Smallest id reachable over all pairs at most two bits apart."""
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if group[a] != group[b] and bin(prints[a] ^ prints[b]).count("1") <= 2:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_some_mask_leaves_out_any_two_bits():
    masks = [int(m) for m in covering_masks()]
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in combinations(range(64), 2))
    assert max(bin(m).count("1") for m in masks) <= 38


def test_documents_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"Word{i}Ä" for i in range(50)]
    texts = [None, "", " \t\n\x0b", "One", "one", "one two", "one\ntwo", "x" * 3_000_000 + " y z", "    a"]
    for _ in range(60):  # each text with copies in which one of many words differs
        base = rng.choices(words, k=rng.choice([3, 20, 400]))
        texts += [" ".join(base)] * 2 + [" ".join([*base[:-1], rng.choice(words)]) for _ in range(3)]
    docs = spark.createDataFrame([(i * 7 % 1009, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash_components(docs).collect()}
    prints = {i * 7 % 1009: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == components_of(prints)
    assert simhash_components(docs.limit(0)).count() == 0


def test_links_join_every_pair_within_two_bits_in_a_crowd(spark):
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(600)} | {rng.getrandbits(64) for _ in range(300)}
    signed = {int(np.uint64(p).astype(np.int64)): p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    edges = [(signed[r.a], signed[r.b]) for r in links(table).collect()]
    assert all(bin(a ^ b).count("1") <= 2 for a, b in edges)
    group = {p: p for p in prints}
    for a, b in edges:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    assert group == components_of({p: p for p in prints})


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "q r s t")], "doc_id int, text string")
    got = simhash_components(docs).select("doc_id", "component_id").orderBy(F.col("component_id").desc(), "doc_id").collect()
    assert [tuple(r) for r in got] == [(None, 3), (3, 3), (3, 3), (None, None)]
