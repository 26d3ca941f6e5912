"""Ranked documents against scores computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from tillwise.llm import lexical_search
from tillwise.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_ranking(docs, items, k):
    counted = {i: plain_terms(t) for i, t in docs}
    counted = {i: c for i, c in counted.items() if c}
    n, length = len(counted), sum(c.total() for c in counted.values())
    df = Counter(t for c in counted.values() for t in c)
    rows = []
    for item, text in items:
        scores = {}
        for i, c in counted.items():
            m = 100 - 25 + (25 * c.total() * n) // length
            scores[i] = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
                            for t, q in plain_terms(text).items() if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("query_bytes", [10_000_000, 300])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(4)
    words = [f"{'aB'[i % 2]}é{i}" for i in range(300)]
    skewed = [1 / (i + 1) for i in range(300)]

    def text(n):
        return rng.choice([" ", "_-", "\x00"]).join(rng.choices(words, skewed, k=n))

    docs = [(i * 13 % 5003, text(rng.choice([1, 5, 80]))) for i in range(1500)]
    docs += [(6000 + i, docs[3][1]) for i in range(40)] + [(7000, None), (7001, ""), (7002, "?!"), (7003, "x" * 2_500_000 + " a " * 1000)]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "nothing shares this"), (32, docs[3][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = best_documents(table, queries, k=20).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_ranking(docs, items, 20))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in best_documents(docs, items).collect()] == [(1, 1, 1)]
