"""Nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into halves and each half is quantised on its own, so two
small codebooks make a fine grid of cells.  A query walks the cells in order of
summed distance, using a heap, until they hold enough vectors; those are then
compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import stored


@dataclass(frozen=True)
class MultiIndex:
    """A codebook for each half, and how many different vectors each cell of the grid holds."""

    books: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray

    def cells(self, units: np.ndarray) -> np.ndarray:
        first, second = (_distances(h, b).argmin(axis=1) for h, b in zip(_halves(units), self.books, strict=True))
        return first * len(self.books[1]) + second

    def walk(self, units: np.ndarray, enough: int) -> Iterator[list[int]]:
        """For each query the cells nearest to it that together hold ``enough`` vectors."""
        far = [_distances(h, b) for h, b in zip(_halves(units), self.books, strict=True)]
        for a, b in zip(*far, strict=True):
            order_a, order_b = np.argsort(a), np.argsort(b)
            heap, seen, found, held = [(a[order_a[0]] + b[order_b[0]], 0, 0)], {(0, 0)}, [], 0
            while heap and held < enough:
                _, i, j = heapq.heappop(heap)
                cell = int(order_a[i]) * len(b) + int(order_b[j])
                if self.counts[cell]:
                    found.append(cell)
                    held += int(self.counts[cell])
                for x, y in ((i + 1, j), (i, j + 1)):
                    if x < len(a) and y < len(b) and (x, y) not in seen:
                        seen.add((x, y))
                        heapq.heappush(heap, (a[order_a[x]] + b[order_b[y]], x, y))
            yield found


def _halves(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = max(1, units.shape[1] // 2)
    return units[:, :middle], units[:, middle:]


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] + (centres * centres).sum(axis=1) - 2 * x @ centres.T


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codebook(x: np.ndarray, size: int, seed: int, rounds: int = 15) -> np.ndarray:
    """k-means centres; an emptied centre stays where it was."""
    centres = x[np.random.default_rng(seed).choice(len(x), size, replace=False)]
    for _ in range(rounds):
        near = _distances(x, centres).argmin(axis=1)
        counts = np.bincount(near, minlength=size)
        sums = np.stack([np.bincount(near, column, size) for column in x.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], centres)
    return centres


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has a direction: no null, no non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))


def needed_share(index: MultiIndex, units: np.ndarray, k: int, recall: float, queries: int = 200) -> float:
    """Share of the vectors a walk must reach to find ``recall`` of the true ``k`` nearest, measured on a sample."""
    asked, own = units[:queries], index.cells(units)
    near = np.argsort(-(asked @ units.T), axis=1)[:, 1 : k + 1]
    first, second = (_distances(h, b) for h, b in zip(_halves(asked), index.books, strict=True))
    order = np.argsort((first[:, :, None] + second[:, None, :]).reshape(len(asked), -1), axis=1)
    reached = np.cumsum(np.bincount(own, minlength=order.shape[1])[order], axis=1) / len(units)
    shares = np.take_along_axis(reached, np.argsort(order, axis=1), axis=1)
    found = np.take_along_axis(shares, own[near], axis=1)
    return float(np.quantile(found, recall)) if found.size else 1.0


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            recall: float = 0.97, codes: int = 64, sample: int = 20_000, block: int = 10_000, seed: int = 7) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``, without the row's own key.

    Returns ``query_id, rank, vec_id, score``: the cosine in double precision,
    ties to the smaller key.  Every usable vector is indexed; about ``sample`` of
    them fit the codebooks and measure what share of the vectors a walk must
    reach for ``recall``, so data without clusters are searched more widely.
    Vectors and queries meet in blocks of bounded size.  Equal vectors are
    compared once and keep their ``k + 1`` smallest keys, which is all a result
    can show, so a vector that many rows hold costs no more than another.
    Vectors without a direction, null keys, and vectors of another length than
    most take no part; repeated rows count once.
    """
    spark = vectors.sparkSession
    rows, asked = (usable(df.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")), "v")
        .withColumn("h", F.sha1(F.col("v").cast("string"))).distinct() for df in (vectors, queries))
    smallest = rows.withColumn("r", F.row_number().over(Window.partitionBy("h").orderBy("id"))).where(F.col("r") <= k + 1)
    points = stored(smallest.groupBy("h").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    usual = points.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points, asked, total = points.where(F.size("v") == usual["n"]), asked.where(F.size("v") == usual["n"]), usual["count"]
    chosen = points.select("v") if total <= sample else points.select("v").sample(sample / total, seed)
    fitted = _unit(chosen.toPandas()["v"])
    codes = int(np.clip(len(fitted) ** 0.5 / 2, 1, codes))
    index = MultiIndex(tuple(_codebook(h, codes, seed) for h in _halves(fitted)), np.zeros(0, np.int64))
    enough = max(1000, int(needed_share(index, fitted, k, recall) * total))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=index.cells(_unit(batch["v"])) if len(batch) else [])

    points = stored(points.mapInPandas(assign, "h string, v array<double>, ids array<long>, cell long"), "cells")
    held = points.groupBy("cell").count().toPandas()
    counts = np.zeros(codes * codes, np.int64)
    counts[held["cell"]] = held["count"]
    ends = np.cumsum(counts)
    grid = spark.sparkContext.broadcast(MultiIndex(index.books, counts))
    wanted = asked.groupBy("h").agg(F.first("v").alias("v"))
    sections = max(1, -(-wanted.count() // block))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells lie one after another on a line; a vector falls somewhere in its cell's stretch, and blocks cut the line."""
        for batch in batches:
            cell = batch["cell"].to_numpy()
            offset = np.array([int(h[:12], 16) for h in batch["h"]], np.int64) % np.maximum(1, counts[cell])
            yield batch.assign(block=(ends[cell] - counts[cell] + offset) // block)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for h, v, cells in zip(batch["h"], batch["v"], grid.value.walk(_unit(batch["v"]), enough) if len(batch) else [], strict=True):
                cells = np.sort(cells)
                first, last = (ends[cells] - counts[cells]) // block, (ends[cells] - 1) // block
                out += [(h, v, cells[(first <= b) & (b <= last)], b, int(h[:8], 16) % sections)
                        for b in np.unique(np.r_[first, last, *(np.arange(x, y) for x, y in zip(first, last, strict=True) if y > x + 1)])]
            yield pd.DataFrame(out, columns=["h", "v", "cells", "block", "section"])

    def compare(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(wanted) and len(there):
            x = np.stack(there["v"])
            units, norms, keys, cell = _unit(there["v"]), np.sqrt((x * x).sum(axis=1)), there["ids"].tolist(), there["cell"].to_numpy()
            for begin in range(0, len(wanted), 256):
                some = wanted.iloc[begin : begin + 256]
                visited = np.zeros((len(some), len(counts)), bool)
                for row, cells in zip(visited, some["cells"], strict=True):
                    row[cells] = True
                near = np.where(visited[:, cell], _unit(some["v"]) @ units.T, -2)
                # All that may tie with the k + 1-th best, less a margin for rounding; the exact score and the smallest key then decide.
                place = max(0, len(x) - k - 1)
                least = np.maximum(np.partition(near, place, axis=1)[:, place] - 1e-9, -1.5)
                for h, a, row, low in zip(some["h"], some["v"], near, least, strict=True):
                    at = np.flatnonzero(row >= low)
                    exact = (x[at] * a).sum(axis=1) / (norms[at] * np.sqrt((a * a).sum()))
                    best = np.lexsort(([keys[i][0] for i in at], -exact))[: k + 1]
                    out += [(h, -exact[i], keys[at[i]]) for i in best]
        return pd.DataFrame(out, columns=["h", "far", "ids"])

    visits = wanted.mapInPandas(visit, "h string, v array<double>, cells array<long>, block long, section long")
    dealt = points.mapInPandas(deal, "h string, v array<double>, ids array<long>, cell long, block long").withColumn(
        "section", F.explode(F.sequence(F.lit(0), F.lit(sections - 1)).cast("array<long>")))
    compared = visits.groupBy("block", "section").cogroup(dealt.groupBy("block", "section")).applyInPandas(
        compare, "h string, far double, ids array<long>")
    near = compared.select("h", F.explode(F.transform("ids", lambda i: F.struct("far", i.alias("id")))).alias("hit"))
    best = near.groupBy("h").agg(F.slice(F.sort_array(F.collect_list("hit")), 1, k + 1).alias("hits"))
    own = asked.select("h", F.col("id").alias("query_id")).join(best, "h")
    others = F.slice(F.filter("hits", lambda x: x["id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.far")).alias("score"))
