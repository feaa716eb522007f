"""Clean documents line by line, then reject those that lose too much.

A line goes when it fails one of these rules:

* punctuation: it is longer than a heading and no sentence ends in it, or many of its words carry
  runs of symbols;
* navigation: separators such as ``|`` or ``»`` split it into short labels;
* boilerplate: it is short, and stock phrases of web pages make up half of it or more.

Repeated lines are counted but stay: refrains and source code need them. Lines that look like
source code are not held to the rules for sentences and labels.

Where a text is wrapped to a width, lines that end in mid-sentence are joined with the next ones first,
and what the rules pass as one line stays whole.

A document is rejected outright when it is very short or mostly repeats itself, and otherwise
when the lines left hold less than half of its words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import IS_SPACE, map_texts, mix, utf8, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_PERCENT = 50
HEADING_WORDS = 12
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SPACES = " \t\n\v\f\r"
NARROWEST_WRAP, WIDEST_WRAP = 40, 200  # characters; shorter and longer lines aren't taken as wrapped
#: Marks that end sentences in other scripts, such as the danda and the Urdu full stop.
OTHER_MARKS = (
    "…。！？．｡；：\u037e\u0589\u061b\u061d-\u061f\u06d4\u0700-\u0702\u07f9\u0964\u0965\u0df4\u0f0d-\u0f11\u104a\u104b"
    "\u1362\u1367\u1368\u166e\u1735\u1736\u17d4\u17d5\u1803\u1809\u1944\u1945\u1aa8-\u1aab\u1b5a\u1b5b\u1b5e\u1b5f\u1c3b\u1c3c"
    "\u1c7e\u1c7f\u203c\u203d\u2047-\u2049\ua4ff\ua60e\ua60f\ua6f3\ua6f7\ua876\ua877\ua8ce\ua8cf\ua92f\ua9c8\ua9c9\uaa5d-\uaa5f"
    "\uaaf0\uaaf1\uabeb"
)
SENTENCE_END = re.compile(rf"[.!?:;\"'”’»)\]」』）】》{OTHER_MARKS}]\Z")
#: Thai and Lao have no such marks: a space ends the sentence.
SENTENCE_BREAK = re.compile(rf"[.!?:;\u0e00-\u0eff]\s|[{OTHER_MARKS}]")
SEPARATORS = re.compile(r"[|»›•·]|(?<=\s)[>/](?=\s)")
SYMBOL_RUN = re.compile(r"[!?#*$%&=~^_+<>|-]{2,}(?=[\s.,]|$)")
CODE = re.compile(r"[={}\\]|;$|\w\(|\w\[|\w::\w|\s\s#|^(?://|/\*|#|--|>>>|(?:from|import|return)\s)")
STOCK_PHRASES = re.compile(
    r"(?i)\b(?:all rights reserved|cookie policy|accept (?:all )?cookies|privacy policy|terms of (?:use|service)|"
    r"sign (?:in|up)|log ?in|subscribe to|click here|read more|share this|skip to content|enable javascript|lorem ipsum)\b"
)


def good_line(line: str) -> bool:
    """Whether a line with words passes the punctuation, navigation and boilerplate rules."""
    line = line.strip(SPACES)
    spaces = line.count(" ")
    if spaces >= HEADING_WORDS and not SENTENCE_END.search(line, len(line) - 1) and not SENTENCE_BREAK.search(line):
        return bool(CODE.search(line))
    runs = [m.start() for m in SYMBOL_RUN.finditer(line)]
    if len(runs) >= 3 and 4 * sum(k > 0 and line[k - 1] not in SPACES for k in runs) > spaces + 1:
        return False
    marks = len(SEPARATORS.findall(line))
    if marks >= 2 and 6 * marks > spaces + 1 and not CODE.search(line):
        return False
    if spaces >= 30 or not STOCK_PHRASES.search(line):
        return True
    words = len(SEPARATORS.sub(" ", line).split())
    return 2 * sum(len(phrase.split()) for phrase in STOCK_PHRASES.findall(line)) < words


def paragraphs(lines: list[str]) -> list[list[int]]:
    """Places of the lines that belong together, for lines that no blank line parts.

    A line goes on in the next one if no sentence ends with it and that one's first word would not
    have fitted on it. The longest line tells the width.
    """
    sizes = [len(x.rstrip(SPACES)) for x in lines]
    width = max((n for n in sizes if n <= WIDEST_WRAP), default=0)
    out: list[list[int]] = []
    wrapped = False
    for k, line in enumerate(lines):
        if wrapped and sizes[k] <= width and sizes[k - 1] + 1 + len(line.split(None, 1)[0]) > width:
            out[-1].append(k)
        else:
            out.append([k])
        wrapped = NARROWEST_WRAP <= width and sizes[k] <= width and not SENTENCE_END.search(line.rstrip(SPACES))
    return out


def clean_lines(text: str) -> tuple[list[str], int, int]:
    """Lines to keep, the number of words that go with the others, and the repeated lines."""
    lines = text.split("\n")
    good, repeated, seen, block = [True] * len(lines), 0, set(), []

    def judge_block() -> None:
        for part in paragraphs([lines[k] for k in block]) if len(block) > 1 else [[0]] * len(block):
            if not good_line(" ".join(lines[block[k]].strip(SPACES) for k in part)):
                for k in part:  # a bad line doesn't take a good one with it
                    good[block[k]] = len(part) > 1 and good_line(lines[block[k]])
        block.clear()

    for k, line in enumerate(lines):
        if not line.strip(SPACES):
            judge_block()
        else:
            repeated += line in seen
            seen.add(line)
            block.append(k)
    judge_block()
    lost = sum(len(x.encode().split()) for x, stays in zip(lines, good) if not stays)
    return [x for x, stays in zip(lines, good) if stays], lost, repeated


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a run of three words found twice or more in the text."""
    if len(hashes) < 3:
        return np.zeros(len(first) - 1, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1]
    runs = mix(runs * np.uint64(0xBF58476D1CE4E5B9) + hashes[2:] + text[:-2].astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    own = np.flatnonzero(text[:-2] == text[2:])
    order = own[np.argsort(runs[own])]
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    covered = np.zeros(len(hashes), np.int64)
    for k in range(3):
        covered[order[again] + k] = 1
    return np.diff(np.append(0, np.cumsum(covered))[first])


def judge(docs: DataFrame, text: str = "text", *, keys: list[str] | None = None, with_text: bool = True, prefix: str = "") -> DataFrame:
    """One row per document: its ``keys`` (doc_id), counts, verdict and cleaned text.

    Columns, each after ``prefix``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and, if ``with_text``, cleaned (the lines left). A null text has no words and is
    rejected, its ``cleaned`` null. Repeated rows are judged alike; columns that aren't named are not read.
    """

    def work(column: pa.Array) -> dict[str, object]:
        data, offsets = utf8(column)
        words = words_of(data, offsets)
        n_words = np.diff(words.first)

        def per_text(marked: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(marked, dtype=np.int64))[offsets])

        n_repeat = repeated_words(words.hashes, words.first)
        failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
        lines = [clean_lines(x or "") for x in column.to_pylist()]
        lost = np.array([x[1] for x in lines], np.int64)
        out = {
            "n_words": n_words.astype(np.int64),
            "word_chars": per_text(((data & 0xC0) != 0x80) & ~IS_SPACE[data]),
            "n_symbols": per_text(SYMBOLS[data]),
            "n_dup_lines": pa.array([x[2] for x in lines], pa.int64()),
            "n_repeat_words": n_repeat.astype(np.int64),
            "base_failed": failed,
            "kept": ~failed & (100 * (n_words - lost) >= MIN_KEPT_PERCENT * n_words),
        }
        if with_text:
            null = column.is_null().to_pylist()
            out["cleaned"] = pa.array([None if n else "\n".join(x[0]) for x, n in zip(lines, null)], pa.string())
        return {prefix + k: v for k, v in out.items()}

    kinds = dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], "bigint")
    kinds |= {"base_failed": "boolean", "kept": "boolean"} | ({"cleaned": "string"} if with_text else {})
    return map_texts(docs, keys or ["doc_id"], text, ", ".join(f"`{prefix}{k}` {v}" for k, v in kinds.items()), work)
