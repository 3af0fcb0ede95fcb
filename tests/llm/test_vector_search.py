"""Vector search: exact scores, ties, odd vectors, and recall against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from keypool.llm.vector_search import MultiIndex, learn_codes, measured_reach, nearest, nearest_embeddings


def brute(ids, vectors, query, k=10):
    distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distance)) if i != query][:k]
    return [(int(ids[i]), float(distance[i])) for i in order]


def test_index_retrieves_every_code_within_reach():
    codes = np.random.default_rng(1).integers(0, 1 << 16, (3000, 4), np.uint16)
    index = MultiIndex(codes, 3)
    apart = np.bitwise_count(codes[:, :3] ^ codes[7, :3])
    for reach in range(5):
        found = index.candidates(codes[7], reach)
        assert np.array_equal(found, np.flatnonzero((apart <= reach).any(axis=1)))
        assert set(np.flatnonzero(apart.sum(axis=1) < 3 * (reach + 1))) <= set(found)
    assert len(index.candidates(codes[7], 5)) == 3000


def test_index_leaves_most_rows_out(spark, root):
    ids, vectors = embeddings(spark, os.path.join(root, "sf0.1"))
    rows = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "vec_id long, embedding array<double>")
    learned = learn_codes(vectors)
    reach, substrings = measured_reach(rows, F.col("vec_id") % 100 == 0, learned, 10, 0.98)
    codes = learned.codes(vectors)
    index = MultiIndex(codes, substrings)
    share = np.mean([len(index.candidates(code, reach)) for code in codes[::20]]) / len(codes)
    assert share < 0.5


def recall(rows, ids, vectors):
    hits = total = 0
    for q in np.flatnonzero(ids % 100 == 0):
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == ids[q])
        expected = brute(ids, vectors, q)
        assert [r[0] for r in own] == list(range(1, 11))
        hits += len({r[1] for r in own} & {v for v, _ in expected})
        total += 10
    return hits / total


def embeddings(spark, folder):
    data = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toPandas()
    return data["vec_id"].to_numpy(), np.stack(data["embedding"]).astype(float)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_the_embeddings(spark, root, size):
    folder = os.path.join(root, size)
    assert recall(nearest_embeddings(spark, folder).collect(), *embeddings(spark, folder)) >= 0.95


def test_recall_on_vectors_of_unequal_length(spark, root):
    ids, vectors = embeddings(spark, os.path.join(root, "sf0.1"))
    vectors *= np.random.default_rng(3).normal(1, 0.3, (len(ids), 1)).clip(0.1)
    data = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "vec_id long, embedding array<double>")
    assert recall(nearest(data, F.col("vec_id") % 100 == 0).collect(), ids, vectors) >= 0.95


def test_odd_vectors_ties_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.5]), (2, [1.0, 0.5]), (100, [0.0, 1.0]), (5, None), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [1.0, None]), (10, []), (200, [0.0, 0.0]), (11, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    data = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    found = nearest(data, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 2), (0, 3), (0, 100), (100, 2), (100, 3), (100, 0)]
    assert found[0].score == 0.5
    assert nearest(data.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_many_copies_of_one_vector(spark):
    rows = [(i, [1.0, 2.0] if i % 3 else [float(i), 1.0]) for i in range(900)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 100).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 4, 5, 7, 8, 10, 11, 13, 14]
