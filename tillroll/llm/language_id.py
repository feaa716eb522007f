"""Identify languages by rank-order profiles of character n-grams.

A profile is a language's most frequent n-grams of one to three characters, most frequent
first, with a space at each end of a word. A document is compared with each profile by its own
most frequent n-grams: each costs the number of places it is out of, and one that the profile
lacks costs as much as the profile is long. The nearest profile names the language.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.samples import labelled_sample
from tillroll.llm.text import map_texts

PROFILE = 400
SAMPLE = 400
UNKNOWN = "und"
PIECE = 1 << 20
_BITS = np.uint64(21)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(sys.maxunicode + 1):
        x = chr(c)
        if x.isalpha():
            table[c] = ord(x.lower()[0])
    return table


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and how often each occurs."""
    if len(text) > PIECE:  # a very long text, cut between words
        parts, at = [], 0
        while at < len(text):
            end = at + PIECE
            while end < len(text) and text[end].isalpha():
                end += 1
            parts.append(_piece_counts(text[at:end]))
            at = end
        grams, which = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(which, np.concatenate([n for _, n in parts])).astype(np.int64)
    return _piece_counts(text)


def _piece_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    c = np.zeros(len(points) + 2, np.uint64)
    c[1:-1] = _letters()[points]
    inside = c > 0
    one = c[inside]
    two = (c[:-1] << _BITS | c[1:] | np.uint64(1 << 63))[inside[:-1] | inside[1:]]
    three = (c[:-2] << _BITS + _BITS | c[1:-1] << _BITS | c[2:])[inside[1:-1]] | np.uint64(3 << 62)
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int = PROFILE) -> np.ndarray:
    """The ``n`` most frequent n-grams, ties by their own order."""
    if len(grams) > n:
        least = np.partition(counts, len(counts) - n)[len(counts) - n]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:n]


@dataclass
class Profiles:
    languages: list[str]
    grams: np.ndarray  # all profiles' n-grams, sorted
    places: np.ndarray  # place of each in each profile

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how near: 1 for the profile itself, 0 for nothing shared."""
        found = most_frequent(*gram_counts(text or ""))
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, found), len(self.grams) - 1)
        places = np.where((self.grams[at] == found)[:, None], self.places[at], PROFILE)
        own = np.arange(len(found))[:, None]
        distance = np.where(places < PROFILE, np.abs(places - own), PROFILE).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE * len(found))


def profiles(sample: list[tuple[str, str]]) -> Profiles:
    """One profile for each language of (text, language) pairs."""
    languages, own = sorted({y for _, y in sample}), []
    for language in languages:
        parts = [gram_counts(x) for x, y in sample if y == language]
        grams, which = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        own.append(most_frequent(grams, np.bincount(which, np.concatenate([n for _, n in parts]))))
    languages = [x for x, o in zip(languages, own) if len(o)]
    own = [o for o in own if len(o)]
    if not own:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int64))
    grams = np.unique(np.concatenate(own))
    places = np.full((len(grams), len(own)), PROFILE, np.int64)
    for k, o in enumerate(own):
        places[np.searchsorted(grams, o), k] = np.arange(len(o))
    return Profiles(languages, grams, places)


def fit(docs: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang", *, per_language: int = SAMPLE) -> Profiles:
    """Profiles from at most ``per_language`` documents of each language named in ``docs``."""
    named = docs.select(id, language)
    return profiles(labelled_sample(docs.select(id, text), named, id, text, language, per_language))


def identify(docs: DataFrame, model: Profiles, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, lang_pred and score (how near its profile is, 0 to 1).

    A null text, or one without a letter, is ``und`` with score 0. Equally near languages go
    to the first by name. Repeated rows get the same answer; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(column: pa.Array) -> dict[str, object]:
        found = [shared.value.nearest(x) for x in column.to_pylist()]
        return {"lang_pred": pa.array([x for x, _ in found], pa.string()), "score": pa.array([s for _, s in found], pa.float64())}

    return map_texts(docs, [id], text, "lang_pred string, score double", work)
