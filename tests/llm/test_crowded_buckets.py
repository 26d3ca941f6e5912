"""Near copies in buckets that other texts lead; all texts are made up for the test."""

from tests.llm.test_text_operators import DOCS, words
from tillwise.llm.near_duplicates import near_duplicate_classes


def test_near_copies_are_linked_among_many_texts_that_embed_them(spark):
    short = words(32, 60)
    texts = [" ".join(short), " ".join([*short[:30], "changed", *short[31:]])]
    texts += [" ".join([*short, *words(1000 + i, 100)]) for i in range(300)]
    # With few trees the two short texts share one bucket only, and a long text leads it.
    got = near_duplicate_classes(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), trees=4, recall=0.9)
    assert {r.doc_id: (r.class_id, r.links) for r in got.where("doc_id < 2").collect()} == {0: (0, 1), 1: (0, 1)}
