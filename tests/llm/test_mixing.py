"""Source mixing: targets against repeated resharing, copies against their bounds."""

from __future__ import annotations

import math
import random

import pytest

from keypool.llm.mixing import mix_sources, mixed_documents, repeated, word_count

SCHEMA = "doc_id long, source string, size long"


def reshared(sizes: dict, weights=(5.0, 2.0, 1.0), most=3.0) -> dict:
    """Targets by sharing out the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, fixed = float(sum(sizes.values())), {}
    while True:
        rest = [s for s in names if s not in fixed]
        if not rest:
            return fixed
        total = sum(weight[s] for s in rest)
        share = {s: left * weight[s] / total for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def corpus(seed: int) -> list[tuple]:
    """Invented documents: one source holds a third of them, some are empty, one source is null."""
    r = random.Random(seed)
    sources = ["b", "a", None, "é", "z", "Z", "tiny"]
    return [(i, "hot" if i % 3 == 0 else r.choice(sources[: 6 + (i % 50 == 1)]), r.choice([0, 1, 5, 5, r.randint(1, 900)])) for i in range(900)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_copies_and_totals(spark, seed):
    rows = corpus(seed)
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), "size").collect()
    assert sorted((r.doc_id, r.source or "", r["size"]) for r in found) == sorted((i, s or "", n) for i, s, n in rows)
    sizes, largest, taken = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        largest[r.source] = max(largest.get(r.source, 0), r["size"])
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
    targets = reshared(sizes)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        rate = r.target / r.source_size if r.source_size else 0
        assert math.floor(rate) <= r.copies <= min(3, math.floor(rate) + 1)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] + 1e-6


def test_same_rows_give_the_same_copies_in_any_order(spark):
    rows = corpus(4)
    runs = []
    for parts in (1, 7):
        random.Random(parts).shuffle(rows)
        mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(parts), "size")
        runs.append(sorted((r.doc_id, r.copies) for r in mixed.collect()))
    assert runs[0] == runs[1]


def test_every_document_is_repeated_by_its_copies(spark):
    data = spark.createDataFrame([(i, "ab"[i % 2], 10, "kept", 1) for i in range(40)], SCHEMA + ", target string, number int")
    mixed = mix_sources(data, "size", weights=(3.0, 1.0))
    assert mixed.where("number = 1").count() == 40
    emitted = repeated(mixed)
    assert emitted.count() == mixed.agg({"copies": "sum"}).first()[0]
    assert abs(emitted.where("source = 'a'").count() - 30) <= 1
    assert "copies" not in emitted.columns


def test_empty_tables_and_sources_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), "size").count() == 0
    found = mix_sources(spark.createDataFrame([(1, "a", 0), (2, None, 0), (2, None, 0)], SCHEMA), "size").collect()
    assert [(r.target, r.copies) for r in found] == [(0.0, 0)] * 3


def test_words_are_split_at_white_space_alone(spark):
    texts = [(" a\tb\x0bc\r\n", 3), ("a b \x1c", 2), ("", 0), (None, 0), ("x " * 200_000, 200_000)]
    data = spark.createDataFrame(texts, "text string, n long")
    assert data.where(word_count(data["text"]) != data["n"]).count() == 0


def test_whole_documents(spark, tmp_path):
    rows = [(i, None if i == 5 else "one two " * (i % 4), "xy"[i % 2]) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = mixed_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len((t or "").split()) for i, t, _ in rows}
    assert all(r.taken <= 3 * r["size"] for r in found)
