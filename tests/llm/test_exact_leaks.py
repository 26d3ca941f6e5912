"""Benchmark items whose words are mostly slots, or stand in other case; all texts are made up for the test."""

from tillwise.llm.decontamination import contaminated


def test_items_are_found_by_their_exact_words(spark):
    items = ["Calculate 3 + 4 * 5 - 6", "What Is The Capital Of France And Who Was Its First President Then",
             "When Anna met Berta in Paris she gave Carla the old map of Rome that Dora had drawn for Emil"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [f"Before. {i}. After." for i in items] + [f"before, {i.lower()}, after" for i in items] + [f"BEFORE {i.upper()} AFTER" for i in items]
    docs += ["Calculate 7 + 8 * 9 - 1", "What is the largest city of Spain and who was its first mayor then"]
    got = contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {(i, i % 3, False) for i in range(9)}
