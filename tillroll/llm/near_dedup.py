"""Groups of near-duplicate documents: every pair whose word shingles overlap enough is linked.

1. Each text becomes its set of distinct five-word shingles, a fingerprint of that set and a
   signature of minimum hashes. Texts with equal sets form one class, so exact copies, however
   many, are compared once.
2. Classes are posted under their signature's coordinate-value pairs. Two signatures of k
   coordinates that agree on at least t must share one of any k - t + 1 pairs when both choose
   them by one common order. That order is by frequency over all classes, rarest first, so
   passages that many documents share are skipped as long as they don't fill most of a text.
3. Inside a posting, signatures that agree on t coordinates are joined to candidate groups.
4. Texts of each candidate group are compared on their full sets, all pairs at once, and the
   confirmed links' connected components are the groups.

Postings and candidate groups above a block size are cut into blocks that meet pairwise in
separate tasks, so none needs more memory than two blocks and no pair is left out.

Tables between the steps are written under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.text import map_texts, mix, shingles, utf8, words_of
from tillroll.plans.storage import materialize

COORDINATES = 64
ORDER_SLOTS = 1 << 19
BLOCK_ROWS = 4096
BLOCK_BYTES = 16 << 20

_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_FACTORS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def match_threshold(similarity: float, k: int = COORDINATES, missed: float = 1e-5) -> int:
    """Most coordinates that may be asked for while a pair at ``similarity`` is missed so rarely."""
    below, t = 0.0, 0
    while t < k:
        below += comb(k, t) * similarity**t * (1 - similarity) ** (k - t)
        if below > missed:
            break
        t += 1
    return max(1, t)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    return np.unique(shingles(words, width))


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum of each of the coordinates' hashes over a set of shingles, as 32-bit values."""
    low = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(found), 4096):
        part = (found[i : i + 4096, None] ^ _FLIPS) * _FACTORS
        np.minimum(low, part.min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def shingle_sets(docs: DataFrame, id: str, text: str, width: int) -> DataFrame:
    """Per document: n_shingles, fingerprint (null without words) and signature of its set."""

    def work(column: pa.Array) -> dict[str, object]:
        words = words_of(*utf8(column), caseless=True)
        sizes, prints, signatures = [], [], []
        for i in range(len(column)):
            found = shingle_set(words.hashes[words.first[i] : words.first[i + 1]], width)
            sizes.append(len(found))
            if len(found):
                sums = np.array([found.sum(), mix(found).sum()], np.uint64)
                prints.append(sums.tobytes())
                signatures.append(signature(found).tobytes())
            else:
                prints.append(None)
                signatures.append(None)
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "fingerprint": pa.array(prints, pa.binary()),
            "signature": pa.array(signatures, pa.binary()),
        }

    return map_texts(docs, [id], text, "n_shingles bigint, fingerprint binary, signature binary", work)


def _tokens(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit value for each coordinate-value pair."""
    places = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)
    return mix(signatures.astype(np.uint64) | places)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def posting_order(classes: DataFrame) -> np.ndarray:
    """How often coordinate-value pairs occur in all classes, counted in a fixed number of slots.

    The counts only order the pairs, the same way for every class; pairs that share a slot
    make postings longer but lose nothing. The result has one size for any input.
    """
    width = 1 << 13

    def count(batches):
        slots = np.zeros(ORDER_SLOTS, np.int64)
        for batch in batches:
            if batch.num_rows:
                at = _tokens(_matrix(batch.column(0), np.uint32)).ravel() % np.uint64(ORDER_SLOTS)
                slots += np.bincount(at.astype(np.int64), minlength=ORDER_SLOTS)
        for k in range(0, ORDER_SLOTS, width):
            if slots[k : k + width].any():
                yield pa.RecordBatch.from_pydict({"k": [k], "counts": [slots[k : k + width].tobytes()]})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"k": [key[0].as_py()], "counts": [total.tobytes()]})

    parts = (
        classes.select("signature").mapInArrow(count, "k bigint, counts binary")
        .groupBy("k").applyInArrow(add, "k bigint, counts binary")
    )
    order = np.zeros(ORDER_SLOTS, np.int64)
    for k, counts in parts.toLocalIterator():
        order[k : k + width] = np.frombuffer(counts, np.int64)
    return np.minimum(order, 2**31 - 1).astype(np.int32)


def in_blocks(rows: DataFrame, key: list[str], blocks: Column, member: str) -> DataFrame:
    """Deal the members of each key to blocks, and each block to every pair it forms.

    ``blocks`` says how many the key needs. Adds ``tile``; any two members of a key meet in at
    least one tile.
    """
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    return (
        rows.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("tile", F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other"))
        .drop("_blocks", "_own", "_other")
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows sorted by the first ``keys`` long columns, many groups at a time.

    Yields a table and the first row of each group in it (one more than groups).
    """
    kept: list[pa.RecordBatch] = []

    def split(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for k in range(keys):
            values = table.column(k).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        head = [batch.column(k)[0].as_py() for k in range(keys)]
        tail = [batch.column(k)[-1].as_py() for k in range(keys)]
        kept.append(batch)
        if last is not None and head == last and tail == last:
            continue  # still inside one group
        last = tail
        table = pa.Table.from_batches(kept)
        first = split(table)
        if len(first) > 2:
            yield table.slice(0, first[-2]), first[:-1]
        kept = table.slice(first[-2]).to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield table, split(table)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what the relation connects: each record is visited once, from one side.

    ``linked(i, others)`` says which of ``others`` record i is linked to.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = linked(i, left)
            if hit.any():
                links += [(i, j) for j in left[hit]]
                queue += list(left[hit])
                left = left[~hit]
    return links


def candidate_links(classes: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) that connect all classes whose signatures agree on ``threshold`` coordinates."""
    order = classes.sparkSession.sparkContext.broadcast(posting_order(classes))
    prefix = COORDINATES - threshold + 1

    def post(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                tokens = _tokens(_matrix(part.column(1), np.uint32))
                often = order.value[(tokens % np.uint64(ORDER_SLOTS)).astype(np.int64)].astype(np.uint64)
                ranked = np.argsort((often << np.uint64(32)) | (tokens >> np.uint64(32)), axis=1)[:, :prefix]
                short = _matrix(part.column(1), np.uint32).astype(np.uint8)
                rows = np.repeat(np.arange(len(tokens)), prefix)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.take_along_axis(tokens, ranked, 1).ravel().view(np.int64)),
                        part.column(0).take(pa.array(rows)),
                        pa.array([x.tobytes() for x in short], pa.binary()).take(pa.array(rows)),
                    ],
                    names=["token", "class", "short"],
                )

    def meet(batches):
        for table, first in sorted_groups(batches, 2):
            ids = table.column("class").to_numpy()
            short = _matrix(table.column("short").combine_chunks(), np.uint8)
            # Neighbours in a posting that all agree need no further look.
            agree = (short[1:] == short[:-1]).sum(axis=1) >= threshold
            agree[first[1:-1] - 1] = False
            hit = np.flatnonzero(agree)
            pairs = [np.stack([ids[hit], ids[hit + 1]])]
            joined = np.add.reduceat(np.append(agree, False), first[:-1])
            sizes = np.diff(first)
            for g in np.flatnonzero((joined < sizes - 1) & (sizes > 2)):
                rows = short[first[g] : first[g + 1]]
                found = spanning_links(len(rows), lambda i, left, x=rows: (x[left] == x[i]).sum(axis=1) >= threshold)
                if found:
                    pairs.append(ids[first[g] + np.array(found).T])
            a, b = np.concatenate(pairs, axis=1)
            a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    postings = classes.select("class", "signature").mapInArrow(post, "token bigint, class bigint, short binary")
    shared = postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    return (
        in_blocks(postings.join(shared, "token"), ["token"], blocks, "class")
        .select("token", "tile", "class", "short")
        .repartition("token", "tile").sortWithinPartitions("token", "tile", "class")
        .mapInArrow(meet, "a bigint, b bigint")
        .distinct()
    )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of incidence matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    column = np.cumsum(shared) - 1
    keep = shared[item]
    owner, item = owner[keep], column[item[keep]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(item, [low, low + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - low)), np.float32)
        part[owner[i:j], item[i:j] - low] = 1
        common += part @ part.T
    return common


def confirmed_links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all texts of a group with ``percent`` similar shingle sets.

    ``texts`` has root, class and text.
    """

    def compare(batches):
        for table, first in sorted_groups(batches, 2):
            ids = table.column("class").to_numpy()
            pairs = []
            for low, high in zip(first[:-1], first[1:]):
                if high - low < 2:
                    continue
                words = words_of(*utf8(table.column("text").slice(low, high - low)), caseless=True)
                sets = [shingle_set(words.hashes[i:j], width) for i, j in zip(words.first[:-1], words.first[1:])]
                sizes = np.array([len(s) for s in sets], np.int64)
                common = overlaps(sets).astype(np.int64)
                found = spanning_links(
                    len(sets),
                    lambda i, left: 100 * common[i, left] >= percent * (sizes[i] + sizes[left] - common[i, left]),
                )
                pairs += [(ids[low + i], ids[low + j]) for i, j in found]
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    sizes = texts.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES))
    return (
        in_blocks(texts.join(sizes, "root"), ["root"], F.greatest(blocks, F.lit(1)), "class")
        .select("root", "tile", "class", "text")
        .repartition("root", "tile").sortWithinPartitions("root", "tile", "class")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", *, width: int = 5, percent: int = 85
) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Two documents are linked when the shingles they share are at least ``percent`` hundredths
    of all their distinct shingles; ``component_id`` is the smallest id reachable over links
    and ``kept`` marks the document that carries it. Letters A-Z count as a-z.

    A text with fewer than ``width`` words is one shingle. A null or wordless text has none
    and is linked with nothing. Rows that repeat an id are versions of one document:
    what is linked to one of them may be grouped with all. A row without an
    id can't be named: it is linked with nothing, its ``component_id`` is null and it is kept.
    Columns other than the two named are not read.
    """
    sets = materialize(shingle_sets(docs, id, text, width).withColumnRenamed(id, "_id"), "shingle-sets")
    classes = materialize(
        sets.where("_id is not null and fingerprint is not null")
        .groupBy("fingerprint").agg(F.min("_id").alias("class"), F.max("signature").alias("signature")),
        "shingle-classes",
    )
    candidates = components(candidate_links(classes, match_threshold(percent / 100)))
    groups = candidates.unionByName(candidates.select(F.col("root").alias("id"), "root").distinct())
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).join(groups, "id")
    links = confirmed_links(texts.withColumnRenamed("id", "class"), width, percent)
    roots = components(links)
    return (
        sets.join(classes.select("fingerprint", "class"), "fingerprint", "left")
        .join(roots.withColumnRenamed("id", "class"), "class", "left")
        .select(
            F.col("_id").alias(id),
            "n_shingles",
            F.when(F.col("_id").isNotNull(), F.coalesce("root", "class", "_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True)))
    )
