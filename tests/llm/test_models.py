"""Language and quality models on small made-up texts: held-out accuracy, odd texts and empty tables."""

import random

from tillwise.llm.language_id import identify_languages, learn_languages
from tillwise.llm.quality import learn_quality, score_quality

ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "абвгдежз"}


def text(lang: str, seed: int, n: int = 60) -> str:
    draw = random.Random(f"{lang}{seed}")
    vocabulary = random.Random(lang)
    words = ["".join(vocabulary.choices(ALPHABETS[lang], k=5)) for _ in range(80)]
    return " ".join(draw.choices(words, k=n))


def test_languages_of_unseen_and_odd_texts(spark):
    known = spark.createDataFrame([(text(x, i), x) for x in ALPHABETS for i in range(40)] + [(None, "aa"), ("abc", None)], "text string, lang string")
    model = learn_languages(known)
    flag = "\U0001F3F4\U000E0067\U000E0062\U000E0065\U000E006E\U000E0067\U000E007F"
    odd = [None, "", "123 !?", flag, "\U0001F1E9\U0001F1EA"]
    rows = [(text(x, 1000 + i), x) for x in ALPHABETS for i in range(20)] + [(t, "und") for t in odd]
    # A text longer than what is read at once, whose first part is in another language.
    rows.append((text("aa", 1, 2_000) + " " + text("cc", 1, 400_000), "cc"))
    got = identify_languages(spark.createDataFrame(rows, "text string, want string"), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got) and len(got) == len(rows)


def test_more_languages_than_bits_in_a_word(spark):
    names = [f"l{i:03}" for i in range(70)]
    vocabulary = {x: ["".join(random.Random(f"{x}{i}").choices("abcdefghijklmnopqrstuvwxyz", k=7)) for i in range(20)] for x in names}
    known = spark.createDataFrame([(" ".join(random.Random(i).choices(vocabulary[x], k=40)), x) for x in names for i in range(3)], "text string, lang string")
    got = identify_languages(known, learn_languages(known)).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string, quality int")
    docs = spark.createDataFrame([("some text",), (None,)], "text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, learn_languages(none)).collect()} == {("und", 0.0)}
    assert {(r.score, r.predicted) for r in score_quality(docs, learn_quality(none)).collect()} == {(0.5, 0)}
    assert identify_languages(none, learn_languages(none)).count() == score_quality(none, learn_quality(none)).count() == 0


def test_quality_of_unseen_texts(spark):
    def rows(begin, n):
        good = [(text("aa", i, 80).capitalize() + ".", 1) for i in range(begin, begin + n)]
        bad = [("buy now!!! $$$ " * (5 + i % 7), 0) for i in range(begin, begin + n)]
        return spark.createDataFrame(good + bad, "text string, quality int")
    got = score_quality(rows(1000, 30), learn_quality(rows(0, 150))).collect()
    assert sum(r.predicted == r.quality for r in got) >= 0.9 * len(got) and all(0 <= r.score <= 1 for r in got)
