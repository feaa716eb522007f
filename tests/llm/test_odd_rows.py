"""Every operation and pipeline stage on odd rows, an empty table and columns with clashing names."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (
    decontamination, jobs, language_id, licenses, mixing, near_dedup, packing, quality_model, quality_rules, token_counts, toxicity,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Names that the operations use for their own columns and results.
CLASHING = """_quality _kept _cleaned _row _id _times _copy _label _text _n _size _place _slice _one __row row id class root token tile kept score rank
    query_id size source_size taken target piece start length offset sequence_id n_words cleaned component_id held_out lang_pred predicted
    quality toxic passages items""".split()


@pytest.fixture(scope="module")
def clashing(odd_docs):
    """The odd rows with a column under each of those names."""
    own = {c.lower() for c in odd_docs.columns}
    return odd_docs.select("*", *(F.lit(k).alias(name) for k, name in enumerate(CLASHING) if name.lower() not in own))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 1), (None, 1, 1), (6, None, None)], "doc_id bigint, quality int, toxic int")


def _operations(labels) -> dict:
    return {
        "mixing": mixing.mix,
        "language": lambda d: language_id.identify(d, language_id.fit(d)),
        "quality": lambda d: quality_model.score(d, quality_model.fit(d, labels)),
        "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, labels)),
        "rules": quality_rules.judge,
        "near copies": near_dedup.near_duplicates,
        "passages": lambda d: decontamination.benchmark_passages(d, d.select("doc_id", "text"), item_id="doc_id"),
    }


@pytest.mark.parametrize("name", list(_operations(None)))
def test_one_result_for_each_row(clashing, labels, name):
    work = _operations(labels)[name]
    found = work(clashing).select("doc_id").collect()
    assert sorted(str(r[0]) for r in found) == ["1", "2", "3", "4", "4", "5", "6", "None"]
    assert work(clashing.limit(0)).collect() == []


def test_other_results_of_odd_rows(clashing):
    assert licenses.scan(clashing).collect() == [] and licenses.scan(clashing.limit(0)).collect() == []
    assert token_counts.deltas(clashing, {"v": TOKENIZER}).agg(F.sum("documents")).first()[0] == 8
    for docs, n in ((clashing, 8), (clashing.limit(0), 0)):
        placed = packing.pack(packing.token_pieces(docs, TOKENIZER)).collect()
        assert sum(r.piece == 0 for r in placed) == n


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_all_columns(spark, clashing, labels, tmp_path, name):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    kept, none = stage(spark, clashing, str(tmp_path)), stage(spark, clashing.limit(0), str(tmp_path))
    if name != "packing":
        assert kept.columns == none.columns == clashing.columns
        assert {tuple(r)[5:] for r in kept.collect()} <= {tuple(r)[5:] for r in clashing.collect()}
    else:
        assert len({r.doc_id for r in kept.collect()}) == 7
    assert none.collect() == []


def test_packed_tokens_decode_to_the_texts(spark):
    docs = spark.createDataFrame([(k, f"text number {k} " + "and so on " * (k * 97 % 900)) for k in range(40)] + [(40, None)], "doc_id bigint, text string")
    packed = corpus_pipeline.packed(spark, docs, "")
    whole, texts = Tokenizer.from_file(TOKENIZER), {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    assert all(ids[-1] == 0 for ids in texts.values())
    decoded = {k: "".join(whole.decode(ids[:-1]).replace("</w>", "").split()) for k, ids in texts.items()}
    assert decoded == {r.doc_id: "".join((r.text or "").split()) for r in docs.collect()}
    made = packing.sequences(packed).collect()
    assert sum(len(r.tokens) for r in made) == 4 * sum(map(len, texts.values())) and all(len(r.tokens) <= 4 * 2048 for r in made)


@pytest.mark.parametrize("job, columns, folds", [
    (jobs.document_languages, ["doc_id", "held_out", "lang_pred", "score"], (4, 2)),
    (jobs.document_quality, ["doc_id", "held_out", "score", "predicted"], (3, 1)),
    (jobs.document_toxicity, ["doc_id", "held_out", "score", "predicted"], (3, 1)),
])
def test_jobs_hold_out_their_fold(spark, data_dir, job, columns, folds):
    from zlib import crc32

    found = job(spark, f"{data_dir}/odd")
    assert found.columns == columns
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds[0] == folds[1]) and 0 <= r.score <= 1 for r in found.collect())
