"""Token ids of whole texts by a tokenizer file, fast enough for a whole corpus.

Tokenizers that drop white space and mark word ends give every word the same ids wherever it
stands. For those, each distinct word is tokenized once per worker and looked up by its
64-bit hash afterwards; the ids are the same as for the whole text. Any other tokenizer reads
each text as it is.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillroll.llm.text import utf8, words_of

KNOWN_WORDS = 2_000_000
NEW_WORDS = 50_000
# Western letters, then ASCII punctuation but the apostrophe: always one piece of text each.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _by_word(rules: dict) -> bool:
    kinds = [[x["type"] for x in (rules[k] or {}).get(of, [])] for k, of in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    return rules["model"].get("end_of_word_suffix") == "</w>" and kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]


class TextTokenizer:
    """``ids(column)`` gives the token ids of an Arrow string array, text after text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = file.read()
        self.whole = Tokenizer.from_str(rules)
        self.by_word = _by_word(json.loads(rules))
        if self.by_word:
            self.pieces = Tokenizer(self.whole.model)
            self.pieces.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            vocabulary = self.whole.get_vocab()
            self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
            self.is_end[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
            self.forget()

    def forget(self) -> None:
        self.known = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)) for _ in range(2)]
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (one more than texts)."""
        if not self.by_word:
            found = [e.ids for e in self.whole.encode_batch_fast([x or "" for x in column.to_pylist()], add_special_tokens=False)]
            sizes = [len(x) for x in found]
            return np.fromiter(chain.from_iterable(found), np.uint32, sum(sizes)), np.cumsum([0, *sizes])
        word, at, size, first = self._words(column)
        sizes = size[word].astype(np.int64)
        ends = np.cumsum(sizes)
        step = np.repeat(at[word] - (ends - sizes), sizes)
        found = self.pool[step + np.arange(len(step))]
        return found, np.append(0, ends)[first]

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        if not self.by_word:
            return np.diff(self.ids(column)[1])
        word, _, size, first = self._words(column)
        return np.diff(np.append(0, np.cumsum(size[word], dtype=np.int64))[first])

    def _words(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Each word's number among the distinct ones, their places in the pool and sizes, and
        each text's first word."""
        data, offsets = utf8(column)
        words = words_of(data, offsets)
        distinct, sample, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        at, size = self._find(distinct)
        if (missing := np.flatnonzero(at < 0)).size:
            if len(self.known[1][0]) > KNOWN_WORDS:
                self.forget()
                missing = np.arange(len(distinct))
            texts = [data[words.starts[k] : words.ends[k]].tobytes().decode() for k in sample[missing]]
            self._learn(distinct[missing], texts)
            at, size = self._find(distinct)
        return word, at, size, words.first

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, size = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int32)
        for keys, starts, sizes in self.known:
            if len(keys):
                k = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[k] == hashes
                at[hit], size[hit] = starts[k[hit]], sizes[k[hit]]
        return at, size

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Tokenize new words; ``hashes`` are sorted."""
        plain = [PLAIN.fullmatch(x) for x in texts]
        parts = [(m[1].lower(), m[2]) if m else None for m in plain]
        units = self._units({x for p in parts if p for x in p if x})
        rest = iter(self.whole.encode_batch_fast([x for x, p in zip(texts, parts) if p is None], add_special_tokens=False))
        found = [units[p[0]] + units.get(p[1], []) if p else next(rest).ids for p in parts]
        sizes = np.array([len(x) for x in found], np.int32)
        new = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        if self.used + len(new) > len(self.pool):
            self.pool = np.append(self.pool[: self.used], np.zeros(self.used + len(new), np.uint32))
        self.pool[self.used : self.used + len(new)] = new
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += len(new)
        self._add(0, (hashes, starts, sizes))
        if len(self.known[0][0]) > NEW_WORDS:
            self._add(1, self.known[0])
            self.known[0] = tuple(x[:0] for x in self.known[0])

    def _add(self, level: int, more: tuple[np.ndarray, ...]) -> None:
        both = [np.concatenate(x) for x in zip(self.known[level], more)]
        order = np.argsort(both[0], kind="stable")
        self.known[level] = tuple(x[order] for x in both)

    def _units(self, texts: set[str]) -> dict[str, list[int]]:
        """Ids of texts that the tokenizer never splits before its merges."""
        units, out = sorted(texts), {}
        for i in range(0, len(units), 256):
            part = units[i : i + 256]
            ids = self.pieces.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids
            at = 0
            for text, end in zip(part, (np.flatnonzero(self.is_end[ids]) + 1).tolist()):
                out[text] = ids[at:end]
                at = end
        return out


@lru_cache(maxsize=4)
def tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of a file, read once per worker."""
    return TextTokenizer(path)
