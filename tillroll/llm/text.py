"""Vectorised words of many texts at once, for functions that run inside Spark tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts arrive as Arrow string arrays; their UTF-8 buffer is hashed in
place, a slice at a time, so that a very long text needs little more than its own size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES_CASELESS = _BYTE_VALUES.copy()
_BYTE_VALUES_CASELESS[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, SLICE_BYTES + 4096)
_INVERSE_POWERS = _powers(_BASE_INVERSE, SLICE_BYTES + 4096)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of an Arrow string array; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a run of texts: byte span and hash of each, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more than texts


def words_of(data: np.ndarray, offsets: np.ndarray, caseless: bool = False, between: np.ndarray = IS_SPACE) -> Words:
    """Find and hash every word; ``caseless`` treats A-Z as a-z, ``between`` marks the bytes that part words."""
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a text's end also ends its last word
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES_CASELESS if caseless else _BYTE_VALUES
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        part = data[begin : ends[j - 1]]
        up, down = _POWERS, _INVERSE_POWERS
        if len(part) > len(up):  # one word longer than a slice
            up, down = _powers(_BASE, len(part)), _INVERSE_POWERS
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        s = starts[i:j] - begin
        hashes[i:j] = (sums[ends[i:j] - begin] - sums[s]) * down[s]
        i = j
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def runs(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into runs [i, j) of at most ``limit`` bytes, or of one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = j


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text; a shorter text is one run."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xBF58476D1CE4E5B9) + words[k : k + n]
    return mix(out)


def map_texts(
    docs: DataFrame,
    keys: list[str],
    text: str,
    schema: str,
    work: Callable[[pa.Array], dict[str, object]],
) -> DataFrame:
    """One result row per document: its ``keys`` and the columns that ``work`` makes of its text.

    ``work`` gets the texts of a few documents (about a megabyte) and returns equally long
    columns by name, in the order of ``schema``. Keys may include the text itself.
    """
    chosen = docs.select(*(F.col(f"`{k}`") for k in keys), *([] if text in keys else [F.col(text).cast("string")]))
    at = chosen.columns.index(text)
    full = ", ".join([*(f"`{k}` {chosen.schema[k].dataType.simpleString()}" for k in keys), schema])

    def each(batches):
        for batch in batches:
            column = batch.column(at)
            _, offsets = utf8(column)
            for i, j in runs(offsets):
                made = work(column.slice(i, j - i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(i, j - i) for k in range(len(keys))]
                    + [v if isinstance(v, pa.Array) else pa.array(v) for v in made.values()],
                    names=[*keys, *made],
                )

    return chosen.mapInArrow(each, full)
