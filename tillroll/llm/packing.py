"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; all other pieces stay whole. Only how many pieces
there are of each length matters for the plan, so the plan is made from at most as many
counts as a sequence has tokens, whatever the size of the corpus:

* for the longest pieces first, the gap that one leaves is looked up among the lengths, the
  sums of two and the sums of three lengths that are still available, and the combination
  found is used as often as its counts allow;
* pieces that nothing completes exactly are placed by best fit, longest first.

The plan is a short list of fillings, each with the number of sequences made that way. Pieces
are then numbered within their length and take the places the plan has for their number.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.running import running_total
from tillroll.llm.text import map_texts
from tillroll.llm.tokens import tokenizer

SEQUENCE = 2048
END = 0


def token_pieces(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text",
                 *, capacity: int = SEQUENCE, end: int = END) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of at most ``capacity``.

    One row per piece: id, piece (from 0), start (the document's tokens before it), length and
    tokens (its ids as unsigned 32-bit little-endian values). A null text is an empty one, of
    one end token. Other columns are not read.
    """

    def work(column: pa.Array) -> dict[str, object]:
        ids, at = tokenizer(tokenizer_file).ids(column)
        closed = np.insert(ids, at[1:], end).astype("<u4")
        at = at + np.arange(len(at))
        return {"pieces": pa.array(
            [[closed[k : min(k + capacity, b)].tobytes() for k in range(a, b, capacity)] for a, b in zip(at[:-1].tolist(), at[1:].tolist())],
            pa.list_(pa.binary()),
        )}

    return (
        map_texts(docs, [id], text, "pieces array<binary>", work)
        .select(id, F.posexplode("pieces").alias("piece", "tokens"))
        .select(id, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                (F.octet_length("tokens") / 4).cast("long").alias("length"), "tokens")
    )


def _completion(gap: int, have: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, the longest first."""
    if have[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        high = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        good = (have[high] > 0) & (have[total - high] > (high * 2 == total))
        return [int(high[k := int(good.argmax())]), total - int(high[k])] if good.any() else None

    if found := pair(gap, gap - 1):
        return found
    for first in np.flatnonzero(have[: gap - 1])[::-1].tolist():
        if 3 * first < gap:
            break
        have[first] -= 1
        found = pair(gap - first, first)
        have[first] += 1
        if found:
            return [first, *found]
    return None


def fillings(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """How to fill sequences with ``counts[length]`` pieces: lengths side by side, and how often."""
    have = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        have[length] = n
    out, rest = [([capacity], int(have[capacity]))], []
    have[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while have[length]:
            have[length] -= 1
            more = _completion(capacity - length, have)
            have[length] += 1
            if more is None:
                rest.append((length, int(have[length])))
                have[length] = 0
                break
            filling = [length, *more]
            need = {x: filling.count(x) for x in filling}
            times = min(int(have[x]) // n for x, n in need.items())
            for x, n in need.items():
                have[x] -= n * times
            out.append((filling, times))
    return [x for x in out + _best_fit(rest, capacity) if x[1]]


def _best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[tuple[list[int], int]]:
    """Place pieces, longest first, where the least room is left; like sequences are kept as one."""
    open_: dict[tuple[int, ...], int] = {}
    rooms: list[tuple[int, tuple[int, ...]]] = []
    for length, n in pieces:
        while n:
            at = bisect_left(rooms, (length, ()))
            if at < len(rooms):
                room, held = rooms[at]
                fit = room // length
                times = min(n // fit, open_[held]) if n >= fit else 1
                more = min(n, fit)
            else:
                room, held, fit = capacity, (), capacity // length
                times, more = (n // fit, fit) if n >= fit else (1, n)
            filled = held + (length,) * more
            if held:
                open_[held] -= times
                if not open_[held]:
                    rooms.pop(at)
            if filled not in open_ or not open_[filled]:
                insort(rooms, (room - length * more, filled))
            open_[filled] = open_.get(filled, 0) + times
            n -= times * more
    return [(list(k), n) for k, n in open_.items()]


def pack(pieces: DataFrame, capacity: int = SEQUENCE, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to pieces, which should come from a written table.

    Every sequence is filled from offset 0 without gaps and holds at most ``capacity`` tokens.
    Equal rows are different pieces. Columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    plan, first, taken = [], 0, {}
    for lengths, times in fillings({r[0]: r[1] for r in pieces.groupBy(length).count().toLocalIterator()}, capacity):
        at = 0
        for x in lengths:
            plan.append((x, taken.get(x, 0), taken.get(x, 0) + times, first, at))
            taken[x] = taken.get(x, 0) + times
            at += x
        first += times
    places = spark.createDataFrame(plan, "_length bigint, _from bigint, _to bigint, _first bigint, offset bigint")
    numbered = running_total(
        pieces.select(*own, F.lit(1).alias("_one"), F.xxhash64(*own).alias("_place")), [length], "_place", "_one", "_n"
    )
    # At most a few places per length, whatever the number of pieces: safe to send everywhere.
    return numbered.join(
        F.broadcast(places), (F.col(length) == F.col("_length")) & (F.col("_n") >= F.col("_from")) & (F.col("_n") < F.col("_to"))
    ).select(*own, (F.col("_first") + F.col("_n") - F.col("_from")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Training rows: each sequence's tokens in order, from pieces with their ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["tokens"])).alias("tokens"),
    )
