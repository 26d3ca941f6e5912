"""Benchmark passages found in documents even when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hash-joined with those of the benchmark, and the
values in the slots must then correspond one to one.  Windows of the plain words
are joined too, for passages that are mostly slots or stand in other case.
Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import filter_by_keys, row_key, stored

UNITS = ("mm cm km mi ft kg mg lb oz ml cl gal hrs hours hour min minutes minute sec seconds second days day weeks week months month "
         "years year dollars euros pounds cents percent meters metres miles feet inches litres liters grams kilograms degrees").split()
#: Marks put before a name, a number and a unit; the word itself stays behind the mark as the slot's value.
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"


def marked_words(text: Column) -> Column:
    """Words of a text in lower case; those that fill a slot start with its mark.

    A name is a capitalised word inside a sentence; a unit follows a number.
    """
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;:] )(?=\p{Lu}\p{Ll})", NAME)
    joined = F.regexp_replace(named, r"(?<=\p{N})[.,](?=\p{N})", "")
    counted = F.regexp_replace(joined, r"\p{N}+", f" {NUMBER}$0 ")
    measured = F.regexp_replace(counted, rf"({NUMBER}\p{{N}}+ {{1,3}})(?=(?:{'|'.join(UNITS)})\b|[%$€£])", f"$1{UNIT}")
    return F.filter(F.split(F.lower(measured), rf"[^\p{{L}}\p{{M}}\p{{N}}%$€£{NAME}{NUMBER}{UNIT}]+"), lambda w: w != "")


def _template(words: Column) -> Column:
    """Hash of each word, or of its mark alone if it fills a slot."""
    return F.transform(words, lambda w: F.xxhash64(F.when(w < "\u0004", F.substr(w, F.lit(1), F.lit(1))).otherwise(w)))


def _plain(words: Column) -> Column:
    """The words without the marks of slots."""
    return F.transform(words, lambda w: F.when(w < "\u0004", F.substr(w, F.lit(2))).otherwise(w))


def _windows(template: Column, size: int) -> Column:
    """``at``, ``n`` and the hash ``window`` of each run of ``size`` template words, in order."""
    count = F.greatest(F.size(template) - size + 1, F.lit(0))
    shifted = F.arrays_zip(*(F.slice(template, k + 1, count) for k in range(size)))
    return F.transform(shifted, lambda run, i: F.struct(i.cast("int").alias("at"), F.lit(size).alias("n"), F.xxhash64(F.lit(size), run).alias("window")))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5, agreement: float = 0.8,
                 most_broadcast: int = 1_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``share`` of the windows.

    Takes ``doc_id, text`` and ``item_id, text``; returns ``doc_id, row_key,
    item_id, matched`` (the share found) and ``changed`` (some slot has another
    value than the item's).  Where the passage stands, at least ``agreement`` of
    the slot values must correspond one to one.  An item shorter than a window is
    one window of its own length.  Windows that are mostly slots say too little
    and count only with their exact words: an item is also held if ``share`` of
    all its windows stand there word for word, in any case of letters.  Null texts hold nothing and equal rows count as one.  The
    benchmark's windows are broadcast up to ``most_broadcast`` of them and
    shuffled beyond.
    """
    items = stored(benchmark.select("item_id", marked_words(F.coalesce("text", F.lit(""))).alias("words")).distinct(), "items")
    n = F.least(F.size("words"), F.lit(window))
    sizes = sorted(r["n"] for r in items.select(n.alias("n")).where("n > 0").distinct().collect()) or [window]
    runs = F.coalesce(*(F.when(n == s, _windows(F.col("template"), s)) for s in sizes))
    kinds = F.array(*(F.struct(F.lit(exact).alias("exact"), _template(w).alias("template")) for exact, w in ((False, F.col("words")), (True, _plain(F.col("words"))))))
    wanted = (items.select("item_id", "words", F.inline(kinds)).select("item_id", "exact", "words", F.explode(runs).alias("run"))
              .select("item_id", "exact", F.col("run.at").alias("place"), "run.window", F.expr("slice(words, run.at + 1, run.n)").alias("item_part")))
    wanted = wanted.where(F.col("exact") | (F.size(F.filter("item_part", lambda w: w < "\u0004")) * 2 <= F.size("item_part")))
    wanted = stored(wanted.join(wanted.groupBy("item_id", "exact").agg(F.count("*").alias("windows")), ["item_id", "exact"]), "windows")
    known = wanted.select("window").distinct()

    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    runs = F.flatten(F.array(*(_windows(F.col(c), s) for s in sizes for c in ("template", "exact"))))
    spots = keyed.select("row_key", marked_words(F.col("text")).alias("words")).select(
        "row_key", _template(F.col("words")).alias("template"), _template(_plain(F.col("words"))).alias("exact")).select("row_key", F.explode(runs).alias("run"))
    spots = (spots.select("row_key", "run", F.col("run.window").alias("window"))
             .join(F.broadcast(known) if wanted.count() <= most_broadcast else known, "window", "left_semi"))
    found = stored(spots.groupBy("row_key").agg(F.collect_set("run").alias("runs")), "spots")

    # The words of the few documents with a hit; exploding an array of one keeps them from being split again for each run.
    held = filter_by_keys(keyed, found, "row_key", keep=True).join(found, "row_key").dropDuplicates(["row_key"]).select(
        "doc_id", "row_key", "runs", F.explode(F.array(marked_words(F.col("text")))).alias("words"))
    parts = F.transform("runs", lambda r: F.struct(r["at"].alias("at"), r["window"].alias("window"), F.slice("words", r["at"] + 1, r["n"]).alias("doc_part")))
    hits = held.select("doc_id", "row_key", F.inline(parts)).join(wanted, "window")
    pairs = F.zip_with(_plain(F.col("item_part")), _plain(F.col("doc_part")), lambda a, b: F.struct(a.alias("item_part"), b.alias("doc_part")))
    slots = F.filter(pairs, lambda p, i: F.get("item_part", i) < "\u0004")
    passages = hits.select("doc_id", "row_key", "item_id", "exact", "windows", "place", (F.col("at") - F.col("place")).alias("begin"), slots.alias("slots")).groupBy(
        "doc_id", "row_key", "item_id", "exact", "windows", "begin").agg(
        F.collect_set("place").alias("places"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    sides = [F.size(F.array_distinct(F.col(f"slots.{side}"))) for side in ("item_part", "doc_part")]
    agreed = passages.where(F.least(*sides) >= agreement * F.size("slots"))
    return (agreed.groupBy("doc_id", "row_key", "item_id", "exact", "windows").agg(
                F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
                F.max(F.exists("slots", lambda p: p["item_part"] != p["doc_part"])).alias("changed"))
            .withColumn("matched", F.col("found") / F.col("windows")).where(F.col("matched") >= share)
            .groupBy("doc_id", "row_key", "item_id").agg(F.max("matched").alias("matched"), F.max("changed").alias("changed")))
