"""People stay themselves when their names are replaced; all names, numbers and addresses here are made up for the test."""

import re

import pytest

from tillwise.llm.surrogates import replace_personal_data


@pytest.fixture(scope="module")
def rewrite(spark):
    def run(*texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    return run


def test_one_person_keeps_one_name_in_all_its_forms(rewrite):
    text, other = rewrite("Dr. Anna Meyer came. Dr. Meyer spoke, and Anna Meyer left; Anna's hat stayed. MEYER!", "Ask Mr Paul Meyer, not Paula.")
    given, surname = re.match(r"Dr\. (\w+) (\w+) came", text).groups()
    assert text == f"Dr. {given} {surname} came. Dr. {surname} spoke, and {given} {surname} left; {given}'s hat stayed. MEYER!"
    assert given.endswith("a") and not {given, surname} & {"Anna", "Meyer"}
    assert re.fullmatch(rf"Ask Mr \w+[nrs] {surname}, not Paula\.", other) and "Paul " not in other


@pytest.mark.parametrize(("text", "kept", "gone"), [
    ("My name is John Smith.", r"My name is \w+[nrs] \w+\.", "John Smith"),
    ("Г-жа Анна Петрова и Петрова", r"Г-жа [а-яА-Я]+а [а-яА-Я]+ и [а-яА-Я]+", "Анна Петрова"),
    ("Меня зовут Иван Петров", r"Меня зовут [а-яА-Я]+[нрс] [а-яА-Я]+", "Иван Петров"),
    ("Κος Νίκος Παππάς", r"Κος [α-ωΑ-Ως]+ς [α-ωΑ-Ως]+", "Νίκος Παππάς"),
    ("Prof. J. R. O'Neill-Li wrote", r"Prof\. J\. R\. \w+ wrote", "O'Neill-Li"),
    ("from 2001:db8::1 to fe80::", r"from [\da-f]{4}:[\da-f]{3}::\d to [\da-f]{4}::", "2001:db8::1 fe80::"),
    ("call 020 7946 0958 now", r"call \d{3} \d{4} \d{4} now", "020 7946 0958"),
    ("at 12 Apple Tree Lane, or Lindenstraße 7", r"at \d\d \w{5} \w{4} Lane, or \w+straße \d", "Apple Tree Linden")])
def test_values_keep_their_form(rewrite, text, kept, gone):
    new = rewrite(text)[0]
    assert re.fullmatch(kept, new) and not any(word in new.split() for word in gone.split())


def test_many_short_names_stay_apart(rewrite):
    names = [a + b for a in "BCDFGHKLMNPRST" for b in "aeiouy"]
    new = rewrite(*(f"Mr {n} is here" for n in names))
    assert len(set(new)) == len(names) and not {x.split()[1] for x in new} & set(names)


def test_plain_texts_stay(rewrite):
    texts = ["In 2008 Wall Street fell.", "std::vector and a::b at 10:30", "Anna Meyer without a title", "", "The doctor said no."]
    assert rewrite(*texts) == texts
