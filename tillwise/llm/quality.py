"""Text quality scores from a kernel ridge model on document statistics.

A Gaussian kernel over the statistics is approximated by random Fourier
features.  Each partition adds up its part of the ridge model's normal
equations, and isotonic regression turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from tillwise.llm.storage import stored
from tillwise.llm.text_arrays import add_from_texts, chunks, code_points, kind_table, lower_table, word_hashes

STATISTICS = ("log_chars", "log_words", "word_length", "letters", "digits", "spaces", "symbols", "upper",
              "distinct_words", "top_word", "line_length", "distinct_lines")


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, Fourier frequencies and phases, ridge weights, and the calibration curve's points."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.centre) / self.spread @ self.frequencies + self.phases)
        return np.hstack([np.ones((len(stats), 1)), waves * np.sqrt(2 / len(self.phases))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def _repeats(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of different values and of its most frequent value (1 and 0 without values)."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])][: len(values)])
    runs, most = np.diff(np.r_[first, len(values)]), np.zeros(len(sizes))
    np.maximum.at(most, owner[first], runs)
    distinct = np.bincount(owner[first], minlength=len(sizes))
    return np.where(sizes, distinct / np.maximum(1, sizes), 1.0), most / np.maximum(1, sizes)


def statistics(texts: list[str]) -> np.ndarray:
    """One row of :data:`STATISTICS` for each whole text; an empty text has finite values too."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for part in chunks(texts):
        own = texts[part]
        codes, starts = code_points(own)
        codes = np.minimum(codes, len(kind_table()) - 1)
        kinds = kind_table()[codes]
        chars = np.diff(starts) - 1
        share = lambda flags: np.maximum(0, np.add.reduceat(flags, starts[:-1], dtype=np.int64)) / np.maximum(1, chars)
        words, firsts = word_hashes(own)
        n_words = np.diff(firsts)
        letters = share(kinds == 1)
        distinct, top = _repeats(words, firsts)
        lines = [[hash(x) for x in t.split("\n") if x.strip()] for t in own]
        line_starts = np.cumsum([0, *map(len, lines)])
        distinct_lines, _ = _repeats(np.array([h for x in lines for h in x], np.int64), line_starts)
        out[part] = np.stack([
            np.log1p(chars), np.log1p(n_words), letters * chars / np.maximum(1, n_words), letters, share(kinds == 2),
            share(kinds == 3) - 1 / np.maximum(1, chars), share((kinds == 0)),
            share((kinds == 1) & (lower_table()[codes] != codes)) / np.maximum(1e-9, letters),
            distinct, top, np.log1p(n_words / np.maximum(1, np.diff(line_starts))), distinct_lines], axis=1)
    return out


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve closest to ``y`` over ``x`` (pool adjacent violators)."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []
    for a, b in zip(x[order], y[order], strict=True):
        blocks.append([a, b, 1.0])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            a2, b2, n2 = blocks.pop()
            a1, b1, n1 = blocks[-1]
            blocks[-1] = [(a1 * n1 + a2 * n2) / (n1 + n2), (b1 * n1 + b2 * n2) / (n1 + n2), n1 + n2]
    points = np.array(blocks)
    return points[:, 0], points[:, 1]


def learn_quality(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3,
                  seed: int = 7) -> QualityModel:
    """Fit on rows of ``text`` and ``quality`` (1 good, 0 bad); rows without a label are left out.

    A quarter of the rows is kept from the ridge fit and calibrates the scores.
    Give a sample of bounded size (see :func:`labelled_sample`); an empty one
    gives a model that scores every text 0.5.
    """
    rows = labelled.select("text", F.col("quality").cast("double").alias("quality")).where("quality IS NOT NULL")
    measured = add_from_texts(rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4))), {"_stats": ArrayType(DoubleType())},
                              lambda texts: [list(statistics([t or "" for t in texts]))])
    rows = stored(measured.drop("text"), "statistics")
    means = rows.select(*(F.col("_stats")[i].alias(f"s{i}") for i in range(len(STATISTICS)))).agg(
        *(f(f"s{i}") for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    if means[0] is None:
        n = len(STATISTICS)
        return QualityModel(np.zeros(n), np.ones(n), np.zeros((n, 1)), np.zeros(1), np.zeros(2), np.zeros(1), np.full(1, 0.5))
    centre, spread = np.array(means, float).reshape(2, -1)
    random = np.random.default_rng(seed)
    model = QualityModel(centre, np.where(spread > 1e-9, spread, 1), random.normal(0, 1 / width, (len(centre), features)),
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
        for batch in batches:
            x = model.features(np.stack(batch["_stats"]))
            left += x.T @ x
            right += x.T @ batch["quality"].to_numpy()
        yield pd.DataFrame({"sums": [np.vstack([left, right]).tobytes()]})

    fitted = rows.where("part <> 0")
    sums = sum(np.frombuffer(r["sums"]).reshape(-1, features + 1)
               for r in fitted.coalesce(8).mapInPandas(equations, "sums binary").toLocalIterator())
    penalty = ridge * max(1.0, sums[0, 0]) * np.eye(features + 1) / features
    weights = np.linalg.solve(sums[:-1] + penalty, sums[-1])
    check = rows.where("part = 0").toPandas()
    if not len(check):
        check = rows.toPandas()
    raw, calibrated = isotonic(model.features(np.stack(check["_stats"])) @ weights, check["quality"].to_numpy())
    return QualityModel(model.centre, model.spread, model.frequencies, model.phases, weights, raw, calibrated)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 20_000, seed: int = 7) -> DataFrame:
    """About ``most`` documents with their ``quality``; that bound lets the labels be broadcast."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    chosen = known.sample(min(1.0, most / max(1, known.count())), seed)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) from each row's whole ``text``.

    A null text is scored like an empty one.  All other columns stay; earlier
    columns of those two names are replaced.
    """
    def score(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        found = model.score(statistics([t or "" for t in texts]))
        return found, found >= threshold

    scored = add_from_texts(docs, {"score": DoubleType(), "predicted": BooleanType()}, score)
    return scored.withColumn("predicted", F.col("predicted").cast("int"))
