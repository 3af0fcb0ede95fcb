"""Whitening: results against numpy, odd vectors, and tables without variance."""

from __future__ import annotations

import numpy as np
import pytest

from keypool.llm import whitening
from keypool.llm.whitening import usable_vectors, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def expected(x: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    variances, axes = variances[::-1], axes[:, ::-1]
    return centred @ axes[:, :components] / np.sqrt(variances[:components]), variances[:components] / variances.sum()


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_projection_equals_numpy(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(block_rows)
    x = random.normal(size=(300, 5)) * [5, 4, 3, 2, 1] + 10
    x[100:200] = x[100]  # a third of all rows are copies
    rows = spark.createDataFrame([(i % 250, v.tolist()) for i, v in enumerate(x)], SCHEMA).repartition(5)
    found = whiten(usable_vectors(rows), 3)
    projected, explained = expected(x, 3)
    own = sorted((r.vec_id, np.abs(r.whitened).round(9).tolist()) for r in found.rows.collect())
    assert np.allclose([v for _, v in own], [v for _, v in sorted((i % 250, np.abs(p).round(9).tolist()) for i, p in enumerate(projected))])
    assert found.explained == pytest.approx(explained)
    assert found.identity_error < 1e-9


def test_report_counts_in_whole_steps(spark, tmp_path):
    values = np.random.default_rng(5).normal(size=(90, 4))
    odd = [None, [], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("-inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [*((i, v.tolist(), "x") for i, v in enumerate(values)), *((900 + i, v, None) for i, v in enumerate(odd))]
    spark.createDataFrame(rows, SCHEMA + ", number string").write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(1024 * values).astype(int) + 100_000
    found = whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(90) for c in (1, 2, 3, 4)]
    assert {r.n for r in found} == {90}
    assert [r.deviation for r in found[::4]] == ((90 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    projected, explained = expected(x.astype(float), 4)
    assert np.allclose(np.abs([r.whitened for r in found]).reshape(-1, 4), np.abs(projected))
    assert [r.explained for r in found[:4]] == pytest.approx(explained)
    assert found[0].identity_error < 1e-9


def test_tables_without_variance_have_no_components(spark, tmp_path):
    same = whiten(usable_vectors(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(9)], SCHEMA)))
    assert (same.rows.count(), same.explained) == (0, [])
    line = whiten(usable_vectors(spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(9)], SCHEMA)))
    assert [len(r.whitened) for r in line.rows.collect()] == [1] * 9
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_huge_numbers_leave_the_deviation_open(spark, tmp_path):
    rows = [(i, [3e38 * (i == 0), float(i)]) for i in range(50)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).where("component = 1").collect()
    assert {r.deviation is None for r in found if r.vec_id == 0} == {True}
    assert len(found) == 50
