"""Score toxicity with a subsequence string kernel and a support vector machine.

Two words are alike as far as they share three letters in the same order, each shared triple
counting less the wider it is spread. Letters slipped into an insult therefore only weaken the
match, and signs don't count at all. A passage of a few sentences is compared with landmark
words by the sum over its words; the Nyström method turns those sums into features, on which a
linear support vector machine is trained with labelled texts. A text is as toxic as its worst
passage: one plain insult is enough, while a word that clean texts also hold now and then has
to come up more often.

Since the machine is linear in the kernel, a word adds a fixed amount to its passage, and only
words that hold the letters of a landmark in order can add anything. Very long words, rows of
single letters and text without spaces are searched for places that hold a landmark's letters.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.samples import labelled_sample
from tillroll.llm.text import map_texts, utf8, words_of

DECAY = 0.9
OTHER_WORD = 0.5
LANDMARKS = 128
SAMPLE = 4000
LONGEST = 40  # letters of a word that is compared as a whole
SENTENCE_SHARE = 0.3  # weight of single sentences in training, next to 1 for whole texts
RARE = 50  # toxic sentences for each clean passage near a landmark, for it to be enough alone
HALF = 64  # words; a passage is two halves, and each half is in two passages

_CHARS = np.arange(256, dtype=np.uint8)  # letters in lower case, digits and parts of other letters
_CHARS[65:91] += 32
_CHARS[[b for b in range(128) if not chr(b).isalnum()]] = 0
_BITS = np.zeros(256, np.uint64)
_BITS[_CHARS > 0] = np.uint64(1) << (_CHARS[_CHARS > 0].astype(np.uint64) % np.uint64(64))
_DRAWN_OUT = re.compile(rb"([a-z])\1{2,}")
SENTENCES = re.compile(r"(?<=[.!?])\s+|\n+")


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared triples of each row of ``a`` with the same row of ``b``; 0 stands for no letter."""
    n, width = b.shape
    once, twice = (np.zeros((width + 1, n), np.float32) for _ in range(2))
    total = np.zeros(n, np.float32)
    for x in a.T:
        run1, run2 = np.zeros(n, np.float32), np.zeros(n, np.float32)
        once_before, twice_before = once.copy(), twice.copy()
        once *= DECAY
        twice *= DECAY
        for j in range(width):
            same = ((x == b[:, j]) & (x > 0)) * np.float32(DECAY * DECAY)
            total += same * twice_before[j]
            run1 = DECAY * run1 + same
            run2 = DECAY * run2 + same * once_before[j]
            once[j + 1] += run1
            twice[j + 1] += run2
    return total


def _rows(words: list[bytes]) -> np.ndarray:
    width = max(map(len, words), default=1)
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def spelled(word: bytes) -> bytes:
    """A word's letters in lower case, without signs; a letter drawn out longer than two counts twice."""
    letters = _CHARS[np.frombuffer(word, np.uint8)].tobytes().replace(b"\0", b"")
    return _DRAWN_OUT.sub(rb"\1\1", letters)


@lru_cache(maxsize=1024)
def _spread(landmark: bytes) -> re.Pattern:
    """A landmark's letters in order, with up to two others between each."""
    return re.compile(b".{0,2}?".join(re.escape(landmark[k : k + 1]) for k in range(len(landmark))), re.DOTALL)


def places(text: bytes, landmarks: list[bytes]) -> set[bytes]:
    """The parts of a long run of letters that may be a landmark."""
    return {m[0] for mark in landmarks for m in _spread(mark).finditer(text)}


@dataclass
class Units:
    """Words near a landmark: the half passage of each and its likeness to every landmark."""

    half: np.ndarray
    likeness: np.ndarray
    half_text: np.ndarray  # the text of each half

    def passages(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the units' values (or rows of values) over each passage, and its text."""
        sums = np.zeros((len(self.half_text) + 1, *values.shape[1:]))
        np.add.at(sums, self.half, values)
        on = np.append(self.half_text[1:] == self.half_text[:-1], False)
        both = sums[:-1] + sums[1:] * on.reshape(-1, *[1] * (values.ndim - 1))
        return both, self.half_text


def near_landmarks(column: pa.Array, landmarks: list[bytes]) -> Units:
    """Compare every word of the texts, and every run of single letters, with the landmarks."""
    data, offsets = utf8(column)
    words = words_of(data, offsets, caseless=True)
    n = len(words.starts)
    halves = -(-np.diff(words.first) // HALF)
    half_text = np.repeat(np.arange(len(column)), halves)
    if not n or not landmarks:
        return Units(np.zeros(0, np.int64), np.zeros((0, len(landmarks))), half_text)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    half = (np.cumsum(halves) - halves)[text] + (np.arange(n) - words.first[text]) // HALF

    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    held = np.bitwise_or.reduceat(_BITS[data], words.starts)[first]
    letters = _letters(landmarks)
    chosen = np.zeros(len(first), bool)
    for g in letters:
        chosen |= _holds(held, g)
    place = np.cumsum(chosen) - 1
    units = [spelled(data[words.starts[k] : words.ends[k]].tobytes()) for k in first[chosen]]
    at = np.flatnonzero(chosen[which])
    long = [(k, units[place[which[k]]]) for k in at if len(units[place[which[k]]]) > LONGEST]
    units = [u if len(u) <= LONGEST else b"" for u in units]
    at, which = half[at], place[which[at]]

    single = np.flatnonzero(np.diff(np.append(0, np.append((words.ends - words.starts) == 1, False).astype(np.int8))))
    for i, j in zip(single[::2], single[1::2]):
        if j - i >= 4:  # an insult spelled letter by letter
            for k in range(i, j, LONGEST):  # a long run in parts that overlap, each in its own place
                long.append((k, spelled(data[words.starts[k] : words.ends[min(j, k + 2 * LONGEST) - 1]].tobytes())))
    whole_words = len(units)
    more = [(half[k], found) for k, run in long
            for found in places(run, [m for m, g in zip(landmarks, letters) if not g & ~_letters([run])[0]])]
    units += [found for _, found in more]
    at = np.append(at, np.array([k for k, _ in more], np.int64))
    which = np.append(which, np.arange(whole_words, len(units)))
    return Units(at, likeness(units, landmarks, whole_words)[which], half_text)


def _letters(words: list[bytes]) -> np.ndarray:
    """Each word's set of letters, as bits."""
    return np.array([np.bitwise_or.reduce(_BITS[list(w)]) if w else 0 for w in words], np.uint64)


def _holds(held: np.ndarray, letters: np.uint64) -> np.ndarray:
    """Whether words hold a landmark's letters; one may lack where there are eight or more."""
    return np.bitwise_count(letters & ~held) <= np.bitwise_count(letters) // 8


def _found(words: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many first letters of each landmark its word holds in order, and where the last of them stands."""
    count, last, rows = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.arange(len(words))
    landmarks = np.pad(landmarks, ((0, 0), (0, 1)))
    for k, x in enumerate(words.T):
        same = (landmarks[rows, count] == x) & (x > 0)
        count += same
        last[same] = k
    return count, last


def likeness(units: list[bytes], landmarks: list[bytes], whole_words: int | None = None) -> np.ndarray:
    """How completely units hold landmarks, from 0 to 1: the shared triples as a part of the landmark's own.

    A unit that lacks letters of a landmark, or has them in another order, is not like it; one may
    lack where there are eight or more. Letters before and after the landmark make another word,
    so they count more than those slipped into it. Who hides a word slips in one letter, once or
    often; each further kind of letter also speaks for another word. Units after the first
    ``whole_words`` are runs of single letters, which may begin or end with a word such as "a".
    """
    out = np.zeros((len(units), len(landmarks)), np.float32)
    if not units:
        return out
    own = kernel(_rows(landmarks), _rows(landmarks))
    held = _letters(units)
    pairs = [(np.flatnonzero(_holds(held, g)), k) for k, g in enumerate(_letters(landmarks))]
    u, k = np.concatenate([p for p, _ in pairs]), np.repeat([k for _, k in pairs], [len(p) for p, _ in pairs])
    order = np.argsort([len(units[i]) for i in u], kind="stable")
    for part in np.array_split(order, max(1, len(order) // 4096)):
        if not len(part):
            continue
        words, marks = [units[i] for i in u[part]], [landmarks[j] for j in k[part]]
        sizes, whole = np.array([len(w) for w in words]), np.array([len(m) for m in marks])
        ahead, end = _found(_rows(words), _rows(marks))
        for i in np.flatnonzero((ahead < whole) & (whole >= 8)):  # without the first letter that isn't found
            marks[i] = marks[i][: ahead[i]] + marks[i][ahead[i] + 1 :]
        ahead, end = _found(_rows(words), _rows(marks))
        near = np.flatnonzero(ahead == [len(m) for m in marks])
        if len(near):
            words, marks = [words[i] for i in near], [marks[i] for i in near]
            _, start = _found(_rows([w[::-1] for w in words]), _rows([m[::-1] for m in marks]))
            outside = np.minimum(2 * (sizes[near] - 1) - end[near] - start, sizes[near] - [len(m) for m in marks])
            if whole_words is not None:
                outside[u[part][near] >= whole_words] = 0
            kinds = np.array([len(Counter(w) - Counter(m)) for w, m in zip(words, marks)])
            shared = np.minimum(kernel(_rows(words), _rows(marks)) / own[k[part][near]], 1)
            out[u[part][near], k[part][near]] = shared * OTHER_WORD ** (outside + np.maximum(kinds - 1, 0))
    return out


@dataclass
class ToxicityModel:
    landmarks: list[bytes]
    weights: np.ndarray
    bias: float

    def worst(self, column: pa.Array) -> np.ndarray:
        """The machine's value of each text's worst passage."""
        units = near_landmarks(column, self.landmarks)
        sums, text = units.passages(units.likeness @ self.weights)
        out = np.zeros(len(column))
        np.maximum.at(out, text, sums)
        return out + self.bias

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-4 * np.clip(self.worst(column), -100, 100)))


def choose_landmarks(toxic: set[str], clean: set[str], n: int = LANDMARKS) -> list[bytes]:
    """Words that mark toxic sentences: frequent there, rare in clean ones.

    Each distinct sentence counts once, so a sentence that many documents copy has no weight
    of its own.
    """
    def words(sentence: str) -> set[bytes]:
        out = set()
        for word in {spelled(x) for x in sentence.encode().split()}:
            if len(word) <= LONGEST:
                out.add(word)
            else:  # text without spaces: two to four characters may be a word
                run = word.decode(errors="ignore")
                out |= {run[k : k + n].encode() for n in (2, 3, 4) for k in range(len(run) - n + 1)}
        return {w for w in out if len(w) >= 3}

    def count(sentences: set[str]) -> Counter:
        return Counter(w for s in sentences for w in words(s))

    bad, good = count(toxic), count(clean)
    share = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)

    def surprise(w: bytes) -> float:
        """How unlikely the word's sentences would be so toxic by chance (a binomial bound)."""
        n, own = bad[w] + good[w], bad[w] / (bad[w] + good[w])
        rest = (1 - own) * np.log((1 - own) / (1 - share)) if own < 1 else 0
        return n * (own * np.log(own / share) + rest) if own > share else 0.0

    ranked = {w: surprise(w) for w in bad if bad[w] > 2 and bad[w] > 4 * good[w]}
    likely = [w for w in ranked if ranked[w] > np.log(len(bad) + 1)]
    return sorted(likely, key=lambda w: (-ranked[w], w))[:n]


def _near_passages(texts: list[str], landmarks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Likeness to each landmark of all passages that have any, and the text of each."""
    sums, owner = [np.zeros((0, len(landmarks)))], [np.zeros(0, np.int64)]
    for at in range(0, len(texts), 500):  # a few at a time, for the memory
        units = near_landmarks(pa.array(texts[at : at + 500], pa.string()), landmarks)
        found, text = units.passages(units.likeness)
        near = np.flatnonzero(found.any(axis=1))  # all other passages are alike: zero
        sums.append(found[near])
        owner.append(text[near] + at)
    return np.concatenate(sums), np.concatenate(owner)


def train(sample: list[tuple[str, int]], *, rounds: int = 4, steps: int = 1500, strength: float = 1e-3, seed: int = 3) -> ToxicityModel:
    """Fit the landmarks and the machine on texts labelled 1 (toxic) or 0.

    Every passage of a clean text is clean, and at least the worst one of a toxic text is toxic.
    Which one that is, the machine of the round before says. Single sentences count as toxic by
    themselves if they are near a landmark that clean texts hardly ever come near.
    """
    texts = {y: sorted({text for text, label in sample if int(label) == y}) for y in (0, 1)}
    by = {y: {s for text in texts[y] for s in SENTENCES.split(text) if s.strip()} for y in (0, 1)}
    landmarks = choose_landmarks(by[1] - by[0], by[0])
    if not landmarks:
        return ToxicityModel([], np.zeros(0), -1.0)

    sums, text = _near_passages(texts[1] + texts[0], landmarks)
    single = _near_passages(sorted(by[1] - by[0]), landmarks)[0]
    sure = (single > 0.5).sum(axis=0) > RARE * (sums[text >= len(texts[1])] > 0.5).sum(axis=0)
    single = single[(single[:, sure] > 0.5).any(axis=1)]
    between = likeness(landmarks, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    x = sums @ root
    sizes = [len(texts[1]), len(texts[0]), len(single)]
    y = np.repeat([1.0, -1.0, 1.0], sizes)
    share = np.repeat([0.5 / max(1, sizes[0]), 0.5 / max(1, sizes[1]), SENTENCE_SHARE / max(1, sizes[2])], sizes)
    w, b = root @ np.ones(len(landmarks)), 0.0
    for _ in range(rounds):
        worst = np.zeros((sizes[0] + sizes[1], len(landmarks)))
        order = np.lexsort((x @ w, text))
        last = np.flatnonzero(np.append(text[order][1:] != text[order][:-1], True)) if len(order) else order
        chosen = order[last]
        chosen = chosen[x[chosen] @ w > 0]
        worst[text[chosen]] = x[chosen]
        examples = np.concatenate([worst, single @ root])
        w, b = np.zeros(len(landmarks)), 0.0
        for t in range(1, steps + 1):
            wrong = share * y * (y * (examples @ w + b) < 1)
            step = 10 / np.sqrt(t)
            w += step * (examples.T @ wrong - strength * w)
            b += step * wrong.sum()
    return ToxicityModel(landmarks, root @ w, float(b))


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
        *, per_label: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``per_label`` documents of each label. Without toxic ones all score low."""
    return train(labelled_sample(docs, labels, id, text, label, per_label))


def score(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id and score, from 0 (clean) to 1 (toxic).

    A null or wordless text scores like a clean one. Repeated rows score alike; only the two
    named columns are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, [id], text, "score double", lambda column: {"score": shared.value.scores(column)})
