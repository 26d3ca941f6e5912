"""Corpus operators against brute force on small tables; all texts and personal data are made up for the tests."""

import random
import re

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import LongType

from tillwise.llm.decontamination import contaminated
from tillwise.llm.main_text import main_text, page_blocks, prefixes, suffix_tables
from tillwise.llm.near_duplicates import near_duplicate_classes
from tillwise.llm.storage import small_batches, stored
from tillwise.llm.surrogates import replace_personal_data
from tillwise.llm.text_arrays import add_from_texts

DOCS = "doc_id long, text string, keys string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", "!!!", "one", "one", "One.", "two words"]
    for seed in range(12):
        base = words(seed, 120)
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 4, 9):
            other = list(base)
            for i in random.Random(changes).sample(range(120), changes):
                other[i] = "changed"
            texts.append(" ".join(other))
    sets = [shingles(t) for t in texts]
    near = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    links = [sum(bool(near(a, b)) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[i], *(label[j] for j, b in enumerate(sets) if near(a, b))]) for i, a in enumerate(sets)]
    got = near_duplicate_classes(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == {i: (label[i], links[i]) for i in range(len(texts))}
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_benchmark_item_with_other_numbers_is_found(spark):
    item = "A farmer called Anna sells 12 apples for 3 dollars each and then gives away 4 of the apples she has left to her neighbour"
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(words(5, 40))), (3, None)], "item_id long, text string")
    changed = item.replace("Anna", "Berta").replace("12", "57").replace(" 3 ", " 8 ")
    docs = spark.createDataFrame([(1, f"Before. {item}. After.", ""), (2, f"Before. {changed}. After.", ""), (3, " ".join(words(6, 400)), ""),
                                  (4, None, ""), (5, "", ""), (None, item, "")], DOCS)
    got = {(r.doc_id, r.item_id, r.changed) for r in contaminated(docs, benchmark).collect()}
    assert got == {(1, 1, False), (2, 1, True), (None, 1, False)}
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_surrogates_keep_type_identity_and_surroundings(spark):
    text = "Write to ann.lee@mail.example or 192.0.2.17, not ann.lee@mail.example; Mrs Anna Berg pays with 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text, "k"), (2, "ask ann.lee@mail.example", "k"), (3, None, "k"), (4, "nothing here", None)], DOCS)
    got = {r.doc_id: r for r in replace_personal_data(docs, "secret").collect()}
    pattern = r"Write to (\S+@\S+\.example) or (\d+(?:\.\d+){3}), not (\S+@\S+\.example); Mrs (\w+ \w+) pays with (\d{4} \d{4} \d{4} \d{4})\."
    mail, address, again, name, card = re.fullmatch(pattern, got[1].text).groups()
    assert mail == again == got[2].text.removeprefix("ask ") != "ann.lee@mail.example"
    assert address != "192.0.2.17" and name != "Anna Berg"
    digits = [int(d) for d in reversed(card.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [got[i].replaced for i in (1, 2, 3, 4)] == [5, 1, 0, 0] and got[3].text is None and got[4].text == "nothing here"


@pytest.mark.parametrize(("html", "blocks"), [
    ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three<p>four</article><footer>end</footer>", ["A & B", "one two three", "four"]),
    ("<main><p>kept<div class='ad'>buy</div><section id=comments>nice!</section><p>too</main>", ["kept", "too"]),
    ("<p>no article", ["no article"]), ("", []), ("<script>var a='<p>x</p>'</script>", [])])
def test_page_blocks(html, blocks):
    assert page_blocks(html)[0] == blocks


def test_strings_that_a_host_repeats_are_left_out_of_unmarked_pages(spark):
    notice = "all rights to these pages belong to the people who wrote them"
    own = [" ".join(words(i, 30)) for i in range(4)]
    rows = [(i, f"http://host.example/{i}", f"<div>{t}</div><div>{notice}</div>") for i, t in enumerate(own)]
    rows += [(9, "http://other.example/", f"<div>{notice}</div>"), (10, None, None)]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: (t, len(t)) for i, t in enumerate(own)}, 9: (notice, len(notice)), 10: ("", 0)}


def test_suffixes_of_many_pages_share_a_table():
    pages = [(i, 1, i % 7, i % 2 == 0, words(i, 3 + i % 9)) for i in range(500)]
    batches = [pd.DataFrame(pages[k : k + 100], columns=["row", "host", "same", "article", "blocks"]) for k in range(0, 500, 100)]
    wanted = [(row, host, same, *p) for row, host, same, article, blocks in pages for p in prefixes(blocks, None if article else 8)]
    for rows, tables in ((100_000, 1), (1000, -(-len(wanted) // 1000))):
        got = list(suffix_tables(batches, 8, rows))
        assert len(got) == tables
        assert [r for table in got for r in table.itertuples(index=False, name=None)] == wanted
    assert list(suffix_tables(batches[:0], 8)) == []


def test_long_texts_are_in_memory_a_few_at_a_time(spark):
    docs = spark.createDataFrame([(i, "x" * 300_000, "") for i in range(20)], DOCS).coalesce(1)
    together = add_from_texts(docs, {"chars": LongType()}, lambda texts: [[sum(map(len, texts))] * len(texts)], keep_text=False)
    assert together.columns == ["doc_id", "keys", "chars"]
    got = together.collect()
    assert [r.doc_id for r in got] == list(range(20)) and max(r.chars for r in got) <= 1_300_000

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with small_batches(spark, "1m"):
        handed = stored(docs.mapInArrow(rows, "n long"), "handed")
    sizes = [r.n for r in handed.collect()]
    assert sum(sizes) == 20 and max(sizes) <= 5 and spark.conf.get(name) == before
