"""Packing of documents into token sequences of one length by cutting stock.

Every document first gives up its full-length sequences.  What is left over is
the stock problem: lengths are counted by class, a linear program finds how
often to use each pattern of classes, and a knapsack proposes new patterns until
none improves it.  Whole patterns are dealt to documents by rank.  The few
documents that rounding leaves, and what sticks out of a sequence, are joined
end to end and cut at the sequence length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from tillwise.llm.storage import running_start, small_batches, stored
from tillwise.llm.text_arrays import add_from_texts, chunks

#: Characters that Python takes for white space and the tokenizer does not, or whose lower case depends on neighbours,
#: and the start of special tokens.
_WHOLE = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")
#: Small letters that have been letters in every version of Unicode, of the Latin and Cyrillic scripts.
_LETTERS = "".join(chr(c) for first, last in ("az", "ßö", "øſ", "аџ") for c in range(ord(first), ord(last) + 1))
_WORD = re.compile(f"[{_LETTERS}]+")
#: A word and the punctuation after it.  An apostrophe can belong to letters that follow.
_ENDING = re.compile(rf"(.*[0-9{_LETTERS}])([!-&(-/:-@\[-`{{-~]+)")


class WordCache:
    """Token ids of texts from a tokenizer that never joins characters across white space.

    Such a tokenizer gives each white-space-separated chunk the same ids
    everywhere, so chunks are encoded once and looked up afterwards.
    """

    def __init__(self, definition: str, kind: str, most: int = 400_000):
        self.tokenizer, self.kind, self.most = Tokenizer.from_str(definition), kind, most
        # When ``ids`` is full it becomes ``old``; words still in use return from there.
        self.ids: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        splitter = self.tokenizer.pre_tokenizer
        #: What the tokenizer's model gets for each letter.
        self.forms = {ord(c): "".join(part for part, _ in splitter.pre_tokenize_str(c)) for c in _LETTERS} if splitter else {}
        parts = [part for part, _ in splitter.pre_tokenize_str(_LETTERS + ",é.1)")] if splitter else []
        #: Whether the model gets letters that stand together as one word, and punctuation by itself.
        self.by_kind = parts[:2] == ["".join(self.forms.values()), ","] and len(parts) == 6

    def _encode(self, text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
        # One text a call: a batch call starts threads of its own, and Spark's tasks already fill the cores.
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, self.kind), found.offsets

    def _cut(self, words: list[str], ids: np.ndarray, cuts: list[int]) -> None:
        """Give each word its part of ``ids``, which ends before its entry in ``cuts``."""
        data, begin = ids.tobytes(), 0
        for word, cut in zip(words, cuts, strict=True):
            end = cut * ids.itemsize
            self.ids[word], begin = data[begin:end], end

    def _learn_letters(self, words: list[str]) -> None:
        """Take words of letters straight to the tokenizer's model, which costs less than normalizing and splitting them first."""
        tokenize = self.tokenizer.model.tokenize
        found = [[token.id for token in tokenize(word if word.isascii() else word.translate(self.forms))] for word in words]
        self._cut(words, np.fromiter(chain.from_iterable(found), self.kind), list(accumulate(map(len, found))))

    def _learn_others(self, words: list[str]) -> None:
        """Encode a few words in one call, which costs less than one each, and cut the ids where the next word begins."""
        ids, offsets = self._encode(" ".join(words))
        ends = np.cumsum([len(w) + 1 for w in words])
        self._cut(words, ids, np.searchsorted([begin for begin, _ in offsets], ends).tolist())

    def _learn(self, words: set[str]) -> None:
        """Add words that ``ids`` lacks."""
        self.ids.update((w, self.old[w]) for w in words if w in self.old)
        letters, others, ended = [], [], {}
        for word in words.difference(self.ids):
            if self.by_kind and _WORD.fullmatch(word):
                letters.append(word)
            elif self.by_kind and (parts := _ENDING.fullmatch(word)):
                ended[word] = parts.groups()
            else:
                others.append(word)
        self._learn_letters(letters)
        for begin in range(0, len(others), 64):
            self._learn_others(others[begin : begin + 64])
        if ended:
            self._learn(set(chain.from_iterable(ended.values())).difference(self.ids))
            self.ids.update((word, self.ids[stem] + self.ids[ending]) for word, (stem, ending) in ended.items())

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of a few texts, whose new words are learned together."""
        if len(self.ids) > self.most:
            self.old, self.ids = self.ids, {}
        split = [None if any(c in t for c in _WHOLE) else (t if t.isascii() else unicodedata.normalize("NFC", t)).lower().split() for t in texts]
        words = list(chain.from_iterable(filter(None, split)))
        found = list(map(self.ids.get, words))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        self._learn({words[i] for i in unknown})
        for i in unknown:
            found[i] = self.ids[words[i]]
        known = iter(found)
        return [self._encode(t)[0].tobytes() if own is None else b"".join(islice(known, len(own))) for t, own in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def word_cache(definition: str, kind: str) -> WordCache:
    """The cache of this Python process; Spark's worker processes keep it from one task to the next."""
    return WordCache(definition, kind)


def id_type(definition: str, end_id: int) -> str:
    """Little-endian type that holds all ids of a tokenizer: 16 bits if they are enough, else 32."""
    return "<u2" if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16 else "<u4"


def token_ids(docs: DataFrame, definition: str, end_id: int, kind: str) -> DataFrame:
    """Replace the whole ``text`` (null: empty) by ``ids``: its token ids as numbers of type ``kind``, then ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], kind).tobytes()

    def encode(texts: list[str | None]) -> list[list[bytes]]:
        cache = word_cache(shared.value, kind)
        plain = [t or "" for t in texts]
        return [[ids + end for part in chunks(plain, 200_000) for ids in cache(plain[part])]]

    return add_from_texts(docs, {"ids": BinaryType()}, encode, keep_text=False)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable multiset of ``sizes`` within ``capacity``, as counts."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.flatnonzero((sizes <= room) & (values > 0))
        if len(fits):
            gains = best[room - sizes[fits]] + values[fits]
            if gains.max() > best[room] + 1e-12:
                best[room], last[room] = gains.max(), fits[gains.argmax()]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return float(best[capacity]), counts


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, steps: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Patterns (a count for each size) and how often to use each, rounded down, for the fewest bins.

    A revised simplex method: the dual prices of the present basis are the
    knapsack's values, and its best pattern enters until none is worth more
    than a bin.
    """
    if not len(sizes):
        return []
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(steps):
        inverse = np.linalg.inv(basis)
        used = inverse @ demand
        worth, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + 1e-9:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratios.argmin()] = pattern
    return [(p.astype(int), int(x + 1e-6)) for p, x in zip(basis.T, np.linalg.solve(basis, demand), strict=True) if x >= 1 - 1e-6]


def pack_documents(docs: DataFrame, definition: str, end_id: int, length: int = 4096, classes: int = 64) -> DataFrame:
    """Cut and pack all rows of ``docs`` (columns ``doc_id`` and ``text``) into sequences of ``length`` tokens.

    ``definition`` is the tokenizer's JSON text.  Returns one row for each piece:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Only the last sequence can be shorter than ``length``.  A null or
    empty text is its end token alone; repeated rows are packed each; an empty
    table gives no piece; other columns are ignored.
    """
    spark, unit = docs.sparkSession, length // classes
    kind = id_type(definition, end_id)
    with small_batches(spark):
        base = stored(token_ids(docs.select("doc_id", "text"), definition, end_id, kind).select(
            "doc_id", F.monotonically_increasing_id().alias("row"), (F.octet_length("ids") / np.dtype(kind).itemsize).cast("long").alias("tokens"), "ids"), "tokens")
    rest = F.col("tokens") % length
    sized = base.select("row", F.floor(F.col("tokens") / length).alias("full"), rest.alias("rest"),
                        F.floor(rest / unit).cast("int").alias("class"))
    counted = sized.groupBy("class").agg(F.count("*").alias("rows"), F.sum("full").alias("full")).orderBy("class").collect()
    demand = {r["class"]: r["rows"] for r in counted if r["class"] > 0}
    sizes, next_id = np.array(list(demand), int), sum(r["full"] for r in counted)

    dealt, given = [], dict.fromkeys(demand, 0)
    for pattern, times in cutting_patterns(sizes, np.array(list(demand.values()), float), classes):
        if pattern @ sizes < classes:  # would leave room; its documents are joined end to end instead
            continue
        for size, each in zip(sizes.tolist(), pattern.tolist(), strict=True):
            if each:
                dealt.append((size, given[size], given[size] + each * times, next_id, each))
                given[size] += each * times
        next_id += times
    ranges = spark.createDataFrame(dealt, "in_class int, low long, high long, first_id long, each int")

    ranked = running_start(running_start(sized, "rank", F.lit(1), F.col("row"), ["class"]), "full_id", F.col("full"), F.col("row"))
    placed = ranked.join(F.broadcast(ranges), (F.col("class") == F.col("in_class")) & (F.col("rank") >= F.col("low")) & (
        F.col("rank") < F.col("high")), "left").withColumn(
        "sequence_id", F.expr("first_id + (rank - low) DIV each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.where("sequence_id IS NOT NULL").withColumn("offset", F.coalesce(F.sum("rest").over(order), F.lit(0)))
    inside = inside.withColumn("kept", F.greatest(F.lit(0), F.least("rest", F.lit(length) - F.col("offset"))))
    plan = stored(inside.select("row", "full", "full_id", "rest", "sequence_id", "offset", "kept").unionByName(
        placed.where("sequence_id IS NULL").select("row", "full", "full_id", "rest", "sequence_id", F.lit(0).alias("offset"),
                                                   F.lit(0).alias("kept"))), "plan")
    loose = running_start(plan.withColumn("loose", F.col("rest") - F.col("kept")), "position", F.col("loose"), F.col("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple] = []
            for i, r in enumerate(batch.drop_columns(["doc_id"]).to_pylist()):
                ids = memoryview(np.frombuffer(r["ids"], kind).astype("<u4").tobytes())
                at = [(k * length, length, r["full_id"] + k, 0) for k in range(r["full"])]
                if r["kept"]:
                    at.append((r["full"] * length, r["kept"], r["sequence_id"], r["offset"]))
                start, left, position = r["full"] * length + r["kept"], r["loose"], r["position"]
                while left:
                    size = min(left, length - position % length)
                    at.append((start, size, next_id + position // length, position % length))
                    start, left, position = start + size, left - size, position + size
                pieces += [(i, s, n, zlib.crc32(ids[4 * s : 4 * (s + n)]), r["tokens"], q, o) for s, n, q, o in at]
            columns = [pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)] or [pa.array([], pa.int64())] * 7
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(columns[0]), *columns[1:]], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    key = docs.schema["doc_id"].dataType.simpleString()
    with small_batches(spark):
        return stored(base.join(loose, "row").mapInArrow(cut, f"doc_id {key}, {', '.join(f'`{n}` long' for n in names[1:])}"), "pieces")
