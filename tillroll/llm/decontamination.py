"""Find passages of benchmark items in documents, by Wu-Manber search over words.

Every ten words in a row of an item are a window; an item of fewer words is one window itself.
All windows of one length are searched for at once:

* a shift table says for each pair of words how far it stands from the end of any window, so
  the search jumps over places where none can end;
* where a pair ends a window, the windows with that ending (its bucket) that also agree in the
  hash of the words before are looked up;
* those are compared with the text word for word.

The windows of a benchmark are sent to all workers in blocks of bounded size. A benchmark above
that size is searched for block by block, and what the blocks find is put together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import Words, map_texts, mix, utf8, words_of
from tillroll.plans.storage import materialize

WINDOW = 10
BENCHMARK_BYTES = 16 << 20
LANE = 256

#: Bytes between words: all of ASCII but letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[BETWEEN] = 32
_STEP = np.uint64(0xBF58476D1CE4E5B9)


def spelled(data: np.ndarray, words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words in lower case with one space between them, and where each begins and ends."""
    stays = ~BETWEEN[data]
    stays[words.ends[words.ends < len(data)]] = True
    at = np.append(0, np.cumsum(stays))
    return _LOWER[data[stays]].tobytes(), at[words.starts], at[words.ends]


def _ending(words: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the last two words (of one, where a window has no more)."""
    return words[last] if length == 1 else mix(words[last - 1] * _STEP + words[last])


@dataclass
class Windows:
    """Distinct windows of one length: the shift table, the buckets and the items of each window."""

    length: int
    bits: int
    shifts: np.ndarray
    keys: np.ndarray  # ending and hash of each window, in order
    starts: np.ndarray  # place in the benchmark's spelled text
    ends: np.ndarray
    first: np.ndarray  # each window's first item in ``items``, one more than windows
    items: np.ndarray

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _keys(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        whole = np.zeros(len(last), np.uint64)
        for k in range(self.length):
            whole = whole * _STEP + words[last - k]
        ending = self._slots(_ending(words, last, self.length)).astype(np.uint64)
        return (ending << np.uint64(64 - self.bits)) | (mix(whole) >> np.uint64(self.bits))

    @classmethod
    def build(cls, length: int, words: Words, text: bytes, starts: np.ndarray, ends: np.ndarray,
              last: np.ndarray, item: np.ndarray) -> Windows:
        """Arrange windows that end with the words ``last`` of the benchmark and belong to ``item``."""
        pair = min(2, length)
        bits = min(24, max(10, (16 * len(last)).bit_length()))
        none = np.zeros(0, np.int64)
        out = cls(length, bits, np.full(1 << bits, length - pair + 1, np.uint8), none, none, none, none, none)
        for back in range(length - pair + 1):
            np.minimum.at(out.shifts, out._slots(_ending(words.hashes, last - back, length)), np.uint8(back))
        keys = out._keys(words.hashes, last)
        order = np.argsort(keys, kind="stable")
        keys, last, item = keys[order], last[order], item[order]
        a, b = starts[last - length + 1], ends[last]
        # Windows with one key are nearly always the same words.
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        for k in np.flatnonzero(~new):
            new[k] = text[a[k] : b[k]] != text[a[k - 1] : b[k - 1]]
        out.keys, out.starts, out.ends = keys[new], a[new], b[new]
        out.first, out.items = np.append(np.flatnonzero(new), len(keys)), item
        return out

    def candidates(self, words: Words) -> np.ndarray:
        """Words that end a place where the shift table can't rule out a window."""
        # Texts are cut into lanes that are all searched in step.
        ends = np.maximum(np.diff(words.first) - self.length + 1, 0)
        lanes = -(-ends // LANE)
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(words.first[:-1] + self.length - 1, lanes) + number * LANE
        stop = np.minimum(at + LANE, np.repeat(words.first[1:], lanes))
        found = [at[:0]]
        while len(at):
            shift = self.shifts[self._slots(_ending(words.hashes, at, self.length))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        return np.sort(np.concatenate(found))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Last words of possible occurrences and the window of each, by its bucket."""
        last = self.candidates(words)
        keys = self._keys(words.hashes, last)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        many = high - low
        return np.repeat(last, many), np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())


@dataclass
class Benchmark:
    """A block of benchmark items, ready for the search."""

    ids: list
    text: bytes
    windows: list[Windows]

    @classmethod
    def build(cls, rows: list[tuple], window: int = WINDOW) -> Benchmark:
        """``rows`` are (item id, text); items without words have no window."""
        data, offsets = utf8(pa.array([text for _, text in rows], pa.string()))
        words = words_of(data, offsets, caseless=True, between=BETWEEN)
        text, starts, ends = spelled(data, words)
        sizes = np.diff(words.first)
        owner = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(owner)) - words.first[:-1][owner]
        length = np.minimum(sizes, window)
        groups = []
        for n in np.unique(length[length > 0]).tolist():
            last = np.flatnonzero((length[owner] == n) & (place >= n - 1))
            groups.append(Windows.build(n, words, text, starts, ends, last, owner[last]))
        return cls([i for i, _ in rows], text, groups)

    def search(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, which words are hit, each text's first word, and (text, item) pairs."""
        data, offsets = utf8(column)
        words = words_of(data, offsets, caseless=True, between=BETWEEN)
        edges, pairs, plain = np.zeros(len(words.starts) + 1, np.int64), [np.zeros((2, 0), np.int64)], None
        for group in self.windows:
            last, window = group.occurrences(words)
            if not len(last):
                continue
            plain = plain or spelled(data, words)
            text, starts, ends = plain
            own = zip(starts[last - group.length + 1].tolist(), ends[last].tolist())
            its = zip(group.starts[window].tolist(), group.ends[window].tolist())
            same = np.array([text[a:b] == self.text[c:d] for (a, b), (c, d) in zip(own, its)])
            last, window = last[same], window[same]
            np.add.at(edges, last - group.length + 1, 1)
            np.add.at(edges, last + 1, -1)
            text_of = np.searchsorted(words.first, last, "right") - 1
            text_of, window = np.unique(np.stack([text_of, window]), axis=1)
            many = group.first[window + 1] - group.first[window]
            item = group.items[np.repeat(group.first[window] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
            pairs.append(np.stack([np.repeat(text_of, many), item]))
        hit = np.cumsum(edges)[:-1] > 0
        return np.diff(words.first), hit, words.first, np.unique(np.concatenate(pairs, axis=1), axis=1)


def _blocks(benchmark: DataFrame, id: str, text: str, window: int) -> list[Benchmark]:
    """The distinct items with a text, in blocks of about ``BENCHMARK_BYTES``."""
    rows = benchmark.select(F.col(id).cast("string").alias("id"), F.col(text).cast("string").alias("text")).where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BENCHMARK_BYTES
    block = F.pmod(F.xxhash64("text", "id"), F.lit(n))
    return [Benchmark.build([tuple(r) for r in rows.where(block == k).toLocalIterator()], window) for k in range(n)]


def _joined(passages: Column) -> Column:
    """Passages in order, with those that touch or overlap made one."""
    def add(done: Column, new: Column) -> Column:
        end = F.try_element_at(done, F.lit(-1))  # null before the first passage
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], new["last"]).alias("last"))
        return F.when(end["last"] + 1 >= new["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(new))
        )

    return F.aggregate(F.array_sort(passages), F.slice(passages, 1, 0), add)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
    *, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """One row per document: id, n_words, passages (first and last word, from 0) and items.

    A word is a run of letters, digits and characters outside ASCII; A-Z count as a-z. A
    passage holds the words inside occurrences of an item's windows, ``items`` the distinct ids
    of the items found, as text and in order. Null and empty texts have no words, in documents as in the
    benchmark. Items without an id still mark passages but aren't named. Repeated rows are
    judged alike, and columns that aren't named are not read.
    """
    schema = "n_words bigint, passages array<struct<first: bigint, last: bigint>>, items array<string>"
    sc = docs.sparkSession.sparkContext

    def scan(rows: DataFrame, keys: list[str], column: str, block: Benchmark) -> DataFrame:
        shared = sc.broadcast(block)

        def work(texts: pa.Array) -> dict[str, object]:
            ids = shared.value.ids
            n_words, hit, first, (text_of, item) = shared.value.search(texts)
            opens, closes = hit.copy(), hit.copy()
            inner = np.setdiff1d(first[1:-1], [0, len(hit)])  # a text's end also ends its last passage
            follows, goes_on = hit[:-1].copy(), hit[1:].copy()
            follows[inner - 1] = goes_on[inner - 1] = False
            opens[1:] &= ~follows
            closes[:-1] &= ~goes_on
            start, end = np.flatnonzero(opens), np.flatnonzero(closes)
            offset = first[np.searchsorted(first, start, "right") - 1]
            spans = pa.StructArray.from_arrays([pa.array(start - offset, pa.int64()), pa.array(end - offset, pa.int64())], ["first", "last"])
            named: list[set] = [set() for _ in range(len(texts))]
            for t, i in zip(text_of.tolist(), item.tolist()):
                if ids[i] is not None:
                    named[t].add(ids[i])
            return {
                "n_words": n_words.astype(np.int64),
                "passages": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), spans),
                "items": pa.array([sorted(x) for x in named], pa.list_(pa.string())),
            }

        return map_texts(rows, keys, column, schema, work)

    blocks = _blocks(benchmark, item_id, item_text, window)
    if len(blocks) == 1:
        return scan(docs, [id], text, blocks[0])
    numbered = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).cast("string").alias("text")),
        "numbered-documents",
    )
    found = reduce(DataFrame.unionByName, [scan(numbered, ["row", "id"], "text", block) for block in blocks])
    return found.groupBy("row").agg(
        F.first("id").alias(id), F.first("n_words").alias("n_words"),
        _joined(F.flatten(F.collect_list("passages"))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("row")
