"""Whitened vectors against numpy on the whole table at once."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import whitening

KINDS = "vec_id bigint, embedding array<double>, whitened string, place string"


def test_components_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 40)
    random = np.random.default_rng(1)
    vectors = 1e6 + random.normal(size=(300, 6)) @ random.normal(size=(6, 6))
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i % 290, v.tolist(), "x", None) for i, v in enumerate(vectors)] + [(1000 + i, v, None, "y") for i, v in enumerate(odd)]
    made = whitening.whiten(spark.createDataFrame(rows, KINDS).repartition(7), components=4)
    assert made.n == 300 and made.identity_error < 1e-9

    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert made.variances == pytest.approx(values[::-1][:4]) and made.total_variance == pytest.approx(values.sum())
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = made.rows.collect()
    place = {tuple(v): k for k, v in enumerate(vectors.tolist())}
    got = np.array([r.whitened for r in sorted(found, key=lambda r: place[tuple(r.vector)])])
    assert sorted(r.id for r in found) == sorted(i % 290 for i in range(300))
    assert np.abs(got) == pytest.approx(np.abs(want), abs=1e-6)
    assert np.abs((got * want).mean(axis=0)) == pytest.approx(np.ones(4))  # one sign for all rows


@pytest.mark.parametrize("rows, n", [([], 0), ([(1, [1.0, 2.0], "x", None)] * 3, 3), ([(1, None, None, None)], 0)])
def test_tables_without_variance(spark, rows, n):
    made = whitening.whiten(spark.createDataFrame(rows, KINDS))
    assert made.n == n and [r.whitened for r in made.rows.collect()] == [[None, None]] * n


def test_flat_direction_is_null(spark):
    rows = [(i, [float(i), 1.0, float(i * i)], None, None) for i in range(9)]
    assert all(r.whitened[2] is None and None not in r.whitened[:2] for r in whitening.whiten(spark.createDataFrame(rows, KINDS)).rows.collect())
