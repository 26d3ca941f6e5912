"""Language identification with one Bloom filter that answers for all languages at once.

The filter is bit-sliced: slot ``i`` holds a bit mask with one bit per language,
so the AND of an n-gram's slots is the set of languages that contain it.  A
text's n-grams are looked up together; each language's popcount, less the false
positives its slice is expected to give, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tillwise.llm.text_arrays import add_from_texts, chunks, code_points, kind_table, lower_table, mix, pieces

GRAM_SIZES = (3, 4)
PROBES = 2
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilter:
    """``slots``: a row for each 64 languages, with one language mask per slot; ``false_rate``: chance of a false hit, by language."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside words (edges marked), the text of each, and letters per text."""
    codes, starts = code_points(["", *texts])
    codes = np.minimum(codes, len(kind_table()) - 1)
    letter = kind_table()[codes] == 1
    letters = np.add.reduceat(letter, starts[:-1], dtype=np.int64)[1:]
    seed = mix(np.where(letter, lower_table()[codes], 32).astype(np.uint64))
    hashes, owners = [], []
    text = np.repeat(np.arange(-1, len(texts), dtype=np.int32), np.diff(starts))
    for size in GRAM_SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        value, inner = np.full(n, size, np.uint64), np.ones(n, bool)
        for k in range(size):
            value = value * np.uint64(0x100000001B3) + seed[k : k + n]
            if 0 < k < size - 1:
                inner &= letter[k : k + n]
        kept = np.flatnonzero(inner & (letter[:n] | letter[size - 1 :]))
        hashes.append(mix(value[kept]))
        owners.append(text[kept + 1])
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int32), letters
    return np.concatenate(hashes), np.concatenate(owners), letters


def _texts_by_gram(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different n-grams of some of the texts at a time, and how many of those texts have each."""
    for part in chunks(texts):
        own, _ = pieces(texts[part])
        if len(own) > part.stop - part.start:
            grams = np.unique(np.concatenate([np.unique(_grams([piece])[0]) for piece in own]))
            yield grams, np.ones(len(grams), np.int64)
            continue
        grams, owner, _ = _grams(own)
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        first = np.ones(len(grams), bool)
        first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        yield np.unique(grams[first], return_counts=True)


def _slots_of(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield (grams >> np.uint64(31 * k)) & np.uint64(size - 1)


def learn_languages(labelled: DataFrame, docs_per_language: int = 1000, contrast: float = 0.25,
                    min_share: float = 0.004, most_languages: int = 10_000, seed: int = 7) -> LanguageFilter:
    """Fit the filter on columns ``text`` and ``lang``; rows with a null in either are left out.

    About ``docs_per_language`` rows of each language are sampled, which bounds
    what reaches the driver.  A language contains an n-gram if at least
    ``min_share`` of its texts do, and at least ``contrast`` times the share of
    the language that has it most (foreign passages are rarer than that).
    More than ``most_languages`` raise ``ValueError``; a table without labelled
    texts gives a filter that knows no language.
    """
    known = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().limit(most_languages + 1).collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((0, 1), np.uint8), np.zeros(0))
    if len(sizes) > most_languages:
        raise ValueError(f"there are more than {most_languages} languages")
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    sample = known.sampleBy("lang", {k: min(1.0, docs_per_language / n) for k, n in sizes.items()}, seed)

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for values, counts in _texts_by_gram(rows["text"].tolist()):
                    yield pd.DataFrame({"lang": lang, "gram": values.view(np.int64), "texts": counts})

    sampled = {k: min(n, docs_per_language) for k, n in sizes.items()}
    needed = F.create_map(*(F.lit(x) for k, n in sampled.items() for x in (k, max(1.0 + (n > 20), min_share * n))))
    counted = (sample.mapInPandas(shares, "lang string, gram long, texts long").groupBy("lang", "gram")
               .agg(F.sum("texts").alias("texts")).where(F.col("texts") >= needed[F.col("lang")]).toPandas())
    share = counted["texts"] / counted["lang"].map(sampled).astype(float)
    most = share.groupby(counted["gram"]).transform("max")
    counted = counted[share >= contrast * most]

    largest = max(1, int(counted.groupby("lang").size().max() if len(counted) else 1))
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= min(64, len(languages)))
    slots = np.zeros((-(-len(languages) // 64), 1 << int(16 * largest).bit_length()), kind)
    for i, lang in enumerate(languages):
        grams = counted.loc[counted["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
        for at in _slots_of(grams, slots.shape[1]):
            np.bitwise_or.at(slots[i // 64], at, kind(1 << i % 64))
    filled = np.array([np.count_nonzero(slots[i // 64] & kind(1 << i % 64)) for i in range(len(languages))]) / slots.shape[1]
    return LanguageFilter(languages, slots, filled**PROBES)


def predict(texts: list[str | None], model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; see :func:`identify_languages`."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    own, owner = pieces([t or "" for t in texts])
    letters, total = np.zeros(len(texts), np.int64), np.zeros((len(texts), 1), np.int64)
    hits = np.zeros((len(texts), len(model.languages)), np.int64)
    for part in chunks(own):
        grams, piece, some = _grams(own[part])
        text = owner[part][piece]
        np.add.at(letters, owner[part], some)
        total[:, 0] += np.bincount(text, minlength=len(texts))
        for word, slots in enumerate(model.slots):
            masks = np.full(len(grams), np.iinfo(slots.dtype).max, slots.dtype)
            for at in _slots_of(grams, len(slots)):
                masks &= slots[at]
            for i in range(64 * word, min(64 * word + 64, len(model.languages))):
                hits[:, i] += np.bincount(text[(masks >> slots.dtype.type(i % 64)) & 1 == 1], minlength=len(texts))
    true = np.maximum(0, hits - total * model.false_rate) / (1 - model.false_rate + 1e-12)
    best = true.argmax(axis=1)
    scores = np.where(letters > 0, true.max(axis=1) / np.maximum(1e-9, true.sum(axis=1)), 0)
    return [model.languages[i] if n else UNKNOWN for i, n in zip(best, letters, strict=True)], np.clip(scores, 0, 1)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row, from its whole ``text``.

    The score is the winner's share of all languages' corrected hits.  A null
    text or one without letters gives ``und`` and 0; a text whose n-grams no
    language has, and a tie, give the more frequent language.  A filter that knows
    no language answers ``und``.  Long texts are read in pieces.  All columns stay;
    earlier columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_texts(docs, {"lang_pred": StringType(), "score": DoubleType()}, lambda texts: predict(texts, shared.value))
