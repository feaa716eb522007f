"""Benchmark passages against a search that tries every window at every place."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _by_hand(text: str | None, items: list[tuple]) -> tuple[int, list[int], list[str]]:
    words, hit, found = _lower(text), set(), set()
    for item, item_text in items:
        own = _lower(item_text)
        for k in range(max(1, len(own) - 9) if own else 0):
            window = own[k : k + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found - {"None"})


@pytest.fixture(scope="module")
def made_up():
    """Items that share windows, short ones and odd ones; documents that quote them with changes."""
    pick = random.Random(5)
    prose = lambda n: " ".join(pick.choice(["The", "cat", "of", "été", "7up", "is", "日本", "a", "dog's", "x-ray"]) for _ in range(n))
    items = [(i, prose(pick.randrange(12, 40))) for i in range(20)]
    items += [(20, items[3][1] + " and more"), (21, "Só três"), (22, None), (23, " ,.! "), (None, prose(15)), (3, items[3][1]), (24, "unicorn")]
    docs = [(0, None), (1, ""), (2, "..."), (3, items[0][1]), (4, items[0][1]), (5, "a UNICORN's horn; só, TRÊS!"), (None, items[24][1])]
    for i in range(60):
        quoted = re.sub(" ", lambda m: pick.choice([" ", "\n", ", ", " -- "]), pick.choice(items[:20])[1]).upper().replace("ÉTÉ", "été")
        docs.append((10 + i, " ".join([prose(pick.randrange(400)), quoted[pick.randrange(20) :], prose(pick.randrange(50))])))
    return docs, items


@pytest.mark.parametrize("block_bytes", [decontamination.BENCHMARK_BYTES, 600])  # in one block and in several
def test_passages_match_a_full_search(spark, made_up, monkeypatch, block_bytes):
    docs, items = made_up
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", block_bytes)
    found = decontamination.benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    got = sorted(
        (str(r.doc_id), r.n_words, [k for p in r.passages for k in range(p["first"], p["last"] + 1)], list(r["items"])) for r in found
    )
    assert got == sorted((str(i), *_by_hand(text, items)) for i, text in docs)


def test_passages_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "One short text.", "x")], "item_id bigint, text string, doc_id string")
    found = decontamination.benchmark_passages(odd_docs, items).collect()
    assert sorted((str(r.doc_id), len(r.passages), r["items"]) for r in found) == sorted(
        [("1", 0, []), ("2", 0, []), ("3", 0, []), ("4", 1, ["1"]), ("4", 1, ["1"]), ("None", 1, ["1"]), ("5", 0, []), ("6", 0, [])]
    )
    assert decontamination.benchmark_passages(odd_docs.limit(0), items).collect() == []
    assert all(r.passages == [] for r in decontamination.benchmark_passages(odd_docs, items.limit(0)).collect())
