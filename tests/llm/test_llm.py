"""Each operation against a brute-force version, an exact round trip or held-out labels."""

from __future__ import annotations

import collections
import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (
    components, language_id, licenses, mixing, near_dedup, nearest, packing, quality_model, quality_rules, text, token_counts, toxicity,
)
from tillroll.llm.tokens import TextTokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXT_KINDS = "doc_id bigint, text string"


def _prose(seed: int, n: int, vocabulary: int = 500) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def test_words_match_the_pattern():
    texts = ["One two\x0bthree\x85four", "", None, "  x ", "END", "end\n", "y" * 3000 + " z"]
    column = pa.array(texts).slice(1)
    words = text.words_of(*text.utf8(column), caseless=True)
    counts = [len(WORD.findall(x or "")) for x in texts[1:]]
    assert np.diff(words.first).tolist() == counts
    assert words.hashes[1] == words.hashes[2] and len(set(words.hashes.tolist())) == sum(counts) - 1


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 8), (None, 4), (3, 1)] + [(100, 100 + i) for i in range(1, 50)]
    found = {r.id: r.root for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {2: 1, 3: 1, 9: 8} | {100 + i: 100 for i in range(1, 50)}


def test_components_of_chains_and_hubs(spark):
    pick = random.Random(6)
    names = pick.sample(range(10**6), 3000)
    # A chain, a hub in the middle of its numbers, and loose random links.
    links = list(zip(names[:200], names[1:200])) + [(names[300], other) for other in names[301:2000]]
    links += [tuple(pick.sample(names[2000:], 2)) for _ in range(450)]
    root = {i: i for link in links for i in link}
    for _ in range(len(root)):
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.root for r in found} == {i: r for i, r in root.items() if i != r} and len(found) == len({r.id for r in found})


def _groups(texts: dict[int, str], percent: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    pick, texts = random.Random(4), {}
    for base in range(6):
        words = _prose(base, 120)
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[pick.randrange(len(changed))] = f"new{pick.random()}"
            texts[len(texts) + 1] = " ".join(changed)
    texts |= {80: texts[1].upper(), 81: "", 82: "short text", 83: "Short  text", 84: "x"}
    want = _groups(texts, 85)
    docs = spark.createDataFrame(list(texts.items()), TEXT_KINDS)
    for rows in (near_dedup.BLOCK_ROWS, 3):  # also with groups cut into many blocks
        monkeypatch.setattr(near_dedup, "BLOCK_ROWS", rows)
        found = near_dedup.near_duplicates(docs).collect()
        assert {r.doc_id: r.component_id for r in found} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(odd_docs):
    found = near_dedup.near_duplicates(odd_docs).collect()
    assert len(found) == 8
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(i, i, True) for i in (1, 2, 3, 4, 5, 6)} | {(None, None, True)}
    assert near_dedup.near_duplicates(odd_docs.limit(0)).collect() == []


def test_mix_is_fair_and_repeatable(spark):
    pick = random.Random(2)
    rows = [(i, " ".join(["w"] * pick.randrange(1, 30)), pick.choice(["a", "b", "c", "c", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(docs).collect()
    assert sorted(found) == sorted(mixing.mix(docs.repartition(7)).collect())
    source, taken, target, size = {r[0]: r[2] for r in rows}, collections.Counter(), {}, collections.Counter()
    for r in found:
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 60 and target[s] <= 3 * size[s] + 1e-6 for s in target)


def test_mix_of_odd_rows(odd_docs):
    found = mixing.mix(odd_docs).collect()
    assert len(found) == 8 and all(r.taken == 0 for r in found if r.size == 0)
    assert mixing.mix(odd_docs.limit(0)).collect() == []


def test_tokens_equal_the_tokenizers_own():
    whole = Tokenizer.from_file(TOKENIZER)
    texts = ["a<|endoftext|>b <|endoftext|>", "é ́x", "ΑΣ ΣΑ.", "don't I'LL 12ab 3.14 !!??", "İstanbul ﬁ", "日本語 テスト　a", None, "THE the. The,"]
    mine = TextTokenizer(TOKENIZER)
    ids, at = mine.ids(pa.array(texts))
    want = [whole.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == want
    assert mine.counts(pa.array(texts)).tolist() == [len(x) for x in want]


def test_packing_round_trip(spark, odd_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.token_pieces(docs, TOKENIZER).cache()
    packed = packing.pack(pieces)
    whole, texts = Tokenizer.from_file(TOKENIZER), {r.doc_id: r.text for r in docs.collect()}
    rows, held = packed.collect(), collections.defaultdict(list)
    rebuilt = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(rebuilt[r.doc_id])
        rebuilt[r.doc_id] += r.tokens
        held[r.sequence_id].append((r.offset, r.length))
    for i, x in texts.items():
        assert np.frombuffer(rebuilt[i], "<u4").tolist() == [*whole.encode(x or "", add_special_tokens=False).ids, 0]
    for parts in held.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    joined = packing.sequences(packed).collect()
    assert sum(len(r.tokens) for r in joined) == 4 * sum(r.length for r in rows)


def test_fillings_use_every_piece_once_and_few_sequences():
    lengths = np.clip(np.random.default_rng(1).lognormal(6, 1.2, 20_000), 1, 2048).astype(int).tolist()
    plan, used = packing.fillings(collections.Counter(lengths)), collections.Counter()
    for filling, times in plan:
        assert sum(filling) <= 2048
        for x in filling:
            used[x] += times
    assert used == collections.Counter(lengths)
    assert sum(n for _, n in plan) <= 1.001 * -(-sum(lengths) // 2048)


def test_quality_counts_match_a_plain_version(spark, odd_docs):
    texts = ["a b c a b c d\na b c\n\na b c", "x | y > #z", " ".join(_prose(1, 200, 9)), None, "", "é é é é"]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT_KINDS)
    for r in quality_rules.judge(docs).collect():
        x = texts[r.doc_id] or ""
        words, lines = WORD.findall(x), [y for y in x.split("\n") if WORD.search(y)]
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", x)), len(lines) - len(set(lines)), len(covered)]
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == want
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not r.kept
    assert quality_rules.judge(odd_docs, keys=odd_docs.columns, prefix="_").count() == 8


def test_quality_rules_drop_lines_then_documents():
    prose = "This line says something in full and so it stays where it is, as all such lines do."
    kept, lost, repeated = quality_rules.clean_lines(f"{prose}\nHome | About | Shop | Help\n{prose}\nAll rights reserved")
    assert kept == [prose, prose] and lost == 7 + 3 and repeated == 1


def test_wrapped_paragraphs_and_other_scripts_stay():
    parts = licenses.standard_notices()["GPL-3.0"][-1].split("\n\n")
    for width in (60, 72, 80, 100, 120):
        wrapped = "\n\n".join(textwrap.fill(" ".join(x.split()), width) for x in parts)
        assert quality_rules.clean_lines(wrapped)[1] <= 0.01 * len(wrapped.split())
    for mark in "।۔؟።។။":
        assert quality_rules.good_line("शब्द " * 20 + "अंत" + mark) and quality_rules.good_line("शब्द " * 9 + mark + " शब्द" * 9)
    assert not quality_rules.good_line("शब्द " * 20 + "अंत")
    assert quality_rules.good_line("ภาษาไทย " * 20)


@pytest.mark.parametrize("module, label, line", [(quality_model, "quality", 0.5), (toxicity, "toxic", 0.7)])
def test_models_on_held_out_labels(spark, data_dir, module, label, line):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{n}.parquet") for n in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = module.fit(docs, labels.where(~held))
    rows = module.score(docs, model).join(labels.where(held), "doc_id").collect()
    assert np.mean([(r.score >= line) == bool(r[label]) for r in rows]) >= 0.95
    assert module.fit(docs, labels.limit(0)) is not None


def test_gapped_and_stretched_insults_are_near():
    near = toxicity.likeness([toxicity.spelled(x) for x in (b"idiot", b"i.d.i.o.t!", b"idioot", b"edition")], [b"idiot"])[:, 0]
    assert near[0] == pytest.approx(1) and near[1] > 0.8 and near[2] > 0.4 and near[3] == 0


def test_hidden_insults_score_as_toxic(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{n}.parquet") for n in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    # Made-up sentences for the test; the insults are misspelled on purpose.
    hidden = [form(w) for w in ("clown", "loser", "trash") for form in (str, lambda w: f"{w[:2]}x{w[2:]}", "x".join, "--".join, ".".join, " ".join)]
    scores = model.scores(pa.array([f"The note on the table said what a {w} he was." for w in [*hidden, "closer", "threats", "friend"]]))
    assert (scores[:-3] >= 0.7).all() and (scores[-3:] < 0.7).all()


def test_languages_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.where(~held))
    rows = language_id.identify(docs.where(held), model).join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.98
    assert model.nearest(None) == model.nearest("12 !") == ("und", 0.0)


def test_license_notices(spark, odd_docs):
    notice = licenses.NOTICES["MIT"][1]
    changed = notice.replace("merge,", "fuse,")  # one word of the notice is changed
    filler = " ".join(_prose(3, 400))
    docs = spark.createDataFrame([(1, f"{filler} {changed} {filler}"), (2, filler), (3, "released UNDER the mit license."), (4, None)], TEXT_KINDS)
    rows = licenses.scan(docs).collect()
    assert [(r.doc_id, r.license) for r in sorted(rows)] == [(1, "MIT"), (3, "MIT")]
    assert sorted(rows)[0].first_word == 400 and sorted(rows)[0].excerpt == changed and sorted(rows)[0].containment >= 0.8
    assert licenses.scan(odd_docs).collect() == []


def test_standard_license_headers_and_texts():
    """Also in comments, with typographic quotes, and told apart from the licenses they resemble."""
    gnu = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.")
    texts = [(name, notice) for name, notices in licenses.standard_notices().items() for notice in notices] + [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the “License”);\nyou may not use this file except in compliance with the License."),
        ("GPL-2.0", gnu.format("", "2")), ("GPL-3.0", gnu.format("", "3")), ("LGPL-2.1", gnu.format("Lesser ", "2.1")), ("AGPL-3.0", gnu.format("Affero ", "3")),
    ]
    known = licenses.templates(licenses.standard_notices())
    for name, notice in texts:
        words = notice.split()
        lines = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)]
        for mark in ("", " * ", "// ", "# "):
            bare = licenses.bare_words(*text.utf8(pa.array(["\n".join(mark + x for x in lines)])))[1]
            assert {m[0] for m in licenses.matches(text.shingles(bare.hashes), known)} == {name}, notice[:200]


def test_nearest_equals_brute_force(spark, monkeypatch):
    vectors = np.random.default_rng(8).normal(size=(400, 16)).astype(np.float32)
    vectors[10:20] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    monkeypatch.setattr(nearest, "CANDIDATE_COMPONENTS", 16 * 150)
    monkeypatch.setattr(nearest, "QUERY_COMPONENTS", 16 * 9)
    found = collections.defaultdict(list)
    for r in sorted(nearest.nearest(table, F.col("vec_id") % 20 == 0).collect()):
        found[r.query_id].append(r.vec_id)
    exact = vectors.astype(np.float64)
    for i in range(0, 400, 20):
        scores = np.array([np.dot(v, exact[i]) for v in exact])
        assert found[i] == [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:20]


def test_token_totals_commit_once(spark, tmp_path, odd_docs):
    one = spark.createDataFrame([("red cup", "shop", "en"), ("blue", None, "en")], "text string, source string, lang string")
    new = spark.createDataFrame([("red cup sold", "shop", "en")], "text string, source string, lang string")
    totals = token_counts.TokenTotals(spark, str(tmp_path / "totals"), {"v1": TOKENIZER})
    assert totals.commit("a", added=one) and not totals.commit("a", added=one)
    assert {(r.source, r.documents, r.tokens) for r in totals.totals().collect()} == {("shop", 1, 2), (None, 1, 1)}
    totals.commit("b", added=new, removed=one)  # one revision and one deletion
    assert [(r.source, r.documents, r.tokens) for r in totals.totals().collect()] == [("shop", 1, 3)]
    assert token_counts.deltas(odd_docs, {"v1": TOKENIZER}).agg(F.sum("documents")).first()[0] == 8


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r[0] for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        ids = {r[0] for r in kept.select("doc_id").collect()}
        long = {r[0] for r in docs.where("size(split(text, ' ')) > 60").select("doc_id").collect()}
        assert len((good & long) - ids) <= 0.1 * len(good & long)
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_pipeline_removes_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(200)]
    changed = words[:-19] + [f"new{i}" for i in range(19)]  # 177 of 215 shingles are shared: 82%
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], TEXT_KINDS)
    assert corpus_pipeline.without_near_duplicates(spark, docs, "").count() == 1


def test_pipeline_keeps_one_row_of_each_group_whatever_the_ids(spark):
    one, two = (" ".join(_prose(seed, 80)) for seed in (1, 2))
    rows = [(1, one), (1, one), (None, one), (None, one), (2, two), (1, two), (3, None), (3, None)]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, TEXT_KINDS), "").collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", "", one, two])
