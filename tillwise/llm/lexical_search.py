"""Best documents for each text of a query set, by the rarity and frequency of shared terms, in whole numbers.

Documents are read once into an index of the queries' terms.  Each task then
ranks its documents for all queries.  The short posting lists of a query are
added up term by term.  Their sums give a bar that a document must reach, and
the long lists are looked up only for documents that can still reach it: those
the sums name, and all others only as long as the long lists alone could lift a
document over the bar.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import stored
from tillwise.llm.text_arrays import words_in_pieces

#: Queries are handled in blocks of about this many bytes of text, so that a block fits in every task.
QUERY_BYTES = 16_000_000
#: Upper-case ASCII letters become lower-case; all other ASCII characters but letters and digits separate terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text."""
    counts: Counter[bytes] = Counter()
    for piece in words_in_pieces(text or b"", _TERMS):
        counts.update(piece)
    return counts


def posting_index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all its terms, repeats included), and which of ``terms`` it holds how often (``held``, ``times``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, held, times = [], [], []
            for text in batch["text"].to_pylist():
                counts = term_counts(text)
                known = counts.keys() & terms.keys()
                size.append(counts.total())
                held.append([terms[t] for t in known])
                times.append([counts[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(size, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "n", "held", "times"])

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, held array<int>, times array<int>").where("n > 0")


def document_frequencies(index: DataFrame) -> dict[int, int]:
    """In how many documents each term of the queries stands; counted per batch before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(batch["held"].flatten())
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found], pa.int64())], ["term", "df"])

    counted = index.select("held").mapInArrow(run, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    return {r["term"]: r["df"] for r in counted.collect()}


class _Lists:
    """Posting lists of a batch of documents: for each term the documents' places and what one occurrence list adds."""

    def __init__(self, batch: pa.RecordBatch, documents: int, length: int) -> None:
        self.ids = batch["doc_id"].to_numpy()
        slack = 100 - 25 + 25 * batch["n"].to_numpy() * documents // length
        place = np.repeat(np.arange(len(self.ids)), np.diff(batch["held"].offsets.to_numpy()))
        terms, times = (batch[c].flatten().to_numpy() for c in ("held", "times"))
        order = np.argsort(terms, kind="stable")
        times = times[order].astype(np.int64)
        self.place = place[order]
        self.gain = 1_000_000_000 * times // (1000 * times + 12 * slack[self.place])
        self.ends = np.searchsorted(terms[order], np.arange(terms.max(initial=-1) + 2))
        self.whole: dict[int, np.ndarray] = {}

    def postings(self, term: int) -> slice:
        return slice(self.ends[term], self.ends[term + 1]) if term + 1 < len(self.ends) else slice(0, 0)

    def gains(self, term: int) -> np.ndarray:
        """What a term adds to every document; kept, as queries share their frequent terms."""
        if term not in self.whole:
            self.whole[term] = np.zeros(len(self.ids), np.int64)
            part = self.postings(term)
            self.whole[term][self.place[part]] = self.gain[part]
        return self.whole[term]


def _best(lists: _Lists, weights: dict[int, int], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a batch that reach ``bar`` and can be among its best ``k``."""
    parts = [(part.stop - part.start, term, part) for term, part in ((t, lists.postings(t)) for t in weights) if part.stop > part.start]
    long = [(int(lists.gain[part].max()) * weights[term], term) for n, term, part in parts if n * 8 > len(lists.ids)]
    scores = np.zeros(len(lists.ids), np.int64)
    for n, term, part in parts:
        if n * 8 <= len(lists.ids):
            scores[lists.place[part]] += weights[term] * lists.gain[part]
    left = sum(most for most, _ in long)
    alive = np.arange(len(scores))
    for most, term in [*sorted(long, reverse=True), (0, -1)]:
        if len(alive) > k:
            bar = max(bar, int(np.partition(scores[alive], -k)[-k]))
        alive = alive[scores[alive] + left >= bar]
        if term >= 0:
            scores[alive] += weights[term] * lists.gains(term)[alive]
            left -= most
    alive = alive[scores[alive] > 0]
    return alive, scores[alive]


def _rank(index: DataFrame, queries: list[dict[int, int]], documents: int, length: int, k: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of the best ``k`` documents of every task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            lists = _Lists(batch, documents, length)
            for q, weights in enumerate(queries):
                ids, scores = best[q]
                found, gained = _best(lists, weights, k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.r_[ids, lists.ids[found]], np.r_[scores, gained]
                order = np.lexsort((ids, -scores))[:k]
                best[q] = ids[order], scores[order]
        sizes = [len(ids) for ids, _ in best]
        if sum(sizes):
            columns = np.repeat(np.arange(len(best)), sizes), *(np.concatenate(x) for x in zip(*best, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest score above 0 for each item.

    Takes ``doc_id, text`` (ids are whole numbers) and ``item_id, text``.  Terms
    are runs of letters, digits and all characters beyond ASCII, in which A-Z
    become lower-case.  A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``
    and adds, for each time it stands in the item, its weight times
    ``10^9 tf div (1000 tf + 12 m)`` with ``m = 75 + 25 n N div L``: ``N``
    documents have terms, ``L`` in all and ``n`` in this one.  Equal scores rank
    by ``doc_id``.  Null texts have no terms and rows without a ``doc_id`` are
    left out.  Equal rows of items count once; further texts of an item add
    their terms.  An item that shares no term with any document has no row.
    """
    spark = docs.sparkSession
    items = stored(items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct(), "items")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    ranked = []
    for block in range(blocks):
        texts: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(row["item_id"], Counter()).update(term_counts(row["text"]))
        terms = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
        index = stored(posting_index(docs, terms), "index")
        documents, length = index.agg(F.count("*"), F.sum("n")).first()
        df = document_frequencies(index)
        weight = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for i, n in df.items()}
        queries = [{terms[t]: n * weight[terms[t]] for t, n in counts.items() if terms[t] in weight} for counts in texts.values()]
        names = spark.createDataFrame(list(enumerate(texts)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked.append(_rank(index, queries, documents, length or 1, k).join(F.broadcast(names), "query"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, ranked).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
