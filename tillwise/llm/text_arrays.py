"""Many texts as one numpy array of code points, for work on whole batches at a time.

The functions here run inside Spark tasks.  A batch is cut into chunks of about
``CHUNK_CHARS`` characters (a longer text makes a chunk of its own), so memory
does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

CHUNK_CHARS = 1_000_000
#: No code point above has a letter, a digit or white space.
_TABLE = 0x40000
_BASE = 0x9E3779B97F4A7C15
_WORD = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finisher of splitmix64)."""
    x = (x ^ (x >> _WORD(30))) * _WORD(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _WORD(27))) * _WORD(0x94D049BB133111EB)
    return x ^ (x >> _WORD(31))


@cache
def lower_table() -> np.ndarray:
    """Lower-case form of each code point; forms of several characters keep the original."""
    forms = (chr(i).lower() for i in range(_TABLE))
    return np.fromiter((ord(f) if len(f) == 1 else i for i, f in enumerate(forms)), np.uint32, _TABLE)


@cache
def kind_table() -> np.ndarray:
    """0 other, 1 letter, 2 digit, 3 white space, by code point; the last entry stands for all above."""
    return np.fromiter((1 if c.isalpha() else 2 if c.isdigit() else 3 if c.isspace() else 0
                        for c in map(chr, range(_TABLE))), np.uint8, _TABLE)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, _WORD), np.full(n, pow(_BASE, -1, 1 << 64), _WORD)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``limit`` characters each, and at least one text."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


def pieces(texts: Sequence[str], limit: int = CHUNK_CHARS) -> tuple[list[str], np.ndarray]:
    """Pieces of at most ``limit`` characters that make up the texts, and which text each is from.

    A cut falls between words, unless the last thousand characters before it hold no space.
    """
    out, owner = [], []
    for i, text in enumerate(texts):
        begin = 0
        while len(text) - begin > limit:
            space = text.rfind(" ", begin + limit - 1000, begin + limit)
            end = space + 1 if space > begin else begin + limit
            out.append(text[begin:end])
            owner.append(i)
            begin = end
        out.append(text[begin:])
        owner.append(i)
    return out, np.array(owner, np.int64)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a line break after each, and where each text starts (and the end)."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return codes, starts


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs of letters and digits, lower-cased) and each text's first word.

    The second array has one entry more than there are texts: the end of the last.
    """
    codes, starts = code_points(texts)
    codes = np.minimum(codes, _TABLE - 1)
    kinds = kind_table()[codes]
    inside = np.zeros(len(codes) + 1, np.int8)
    inside[1:] = (kinds == 1) | (kinds == 2)
    edges = np.diff(inside)
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    size = 1 << int(len(codes)).bit_length()
    up, down = _powers(size) if size <= 4 * CHUNK_CHARS else _powers.__wrapped__(size)
    sums = np.zeros(len(codes) + 1, _WORD)
    np.cumsum(mix(lower_table()[codes].astype(_WORD) + _WORD(1)) * up[: len(codes)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, starts)


def words_in_pieces(data: bytes, table: bytes, size: int = CHUNK_CHARS) -> Iterator[list[bytes]]:
    """Words of a UTF-8 text in order, in lists from about ``size`` bytes each.

    ``table`` translates the bytes first and makes every separator a space.
    """
    rest = b""
    for begin in range(0, len(data), size):
        whole, gap, tail = data[begin : begin + size].translate(table).rpartition(b" ")
        if gap:
            yield (rest + whole).split()
        rest = tail if gap else rest + tail
    yield rest.split()


def text_slices(batch: pa.RecordBatch, limit: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``text`` holds about ``limit`` bytes each, and at least one row."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    cuts = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1).tolist()
    for begin, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        yield batch.slice(begin, end - begin)


def add_from_texts(rows: DataFrame, added: dict[str, DataType], compute: Callable[[list[str | None]], Sequence],
                   keep_text: bool = True) -> DataFrame:
    """Add columns computed from some whole texts (column ``text``) at a time.

    ``added`` gives each new column's Spark type; ``compute`` returns their
    values in that order.  All other columns pass through untouched, and earlier
    columns of the new names are replaced.  Without ``keep_text`` the texts do not
    travel back from Python.
    """
    rows = rows.select(*(F.col(f"`{c}`") for c in rows.columns if c not in added))
    kept = [i for i, c in enumerate(rows.columns) if keep_text or c != "text"]
    schema = StructType([*(rows.schema.fields[i] for i in kept), *(StructField(k, v) for k, v in added.items())])
    kinds = [to_arrow_type(f.dataType) for f in schema.fields[len(kept):]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values = compute(part["text"].to_pylist())
                new = [pa.array(v, type=k) for v, k in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *new], names=schema.names)

    return rows.mapInArrow(run, schema)
