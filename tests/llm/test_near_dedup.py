"""Near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from keypool.llm import near_dedup
from keypool.llm.near_dedup import near_duplicates


def expected(rows, size):
    sets = {}
    for doc_id, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
        wide = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + wide]) for i in range(len(words) - wide + 1)} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def edited(words, rng, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "É a b c d", "é a b c d", "a b c d e", "word " * 30_000]
    for _ in range(6):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([60, 200]))]
        texts += [" ".join(base), " ".join(base).upper()] + [edited(base, rng, rng.randint(1, 9)) for _ in range(25)]
    texts += ["common opening passage " * 5 + edited(["x"] * 80, rng, 400) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [None, 4000])
def test_matches_all_pairs(spark, rows, monkeypatch, block):
    if block:
        monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string").repartition(5)
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, size=4).collect()} == expected(rows, 4)


def test_no_documents_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "same text here"), (3, "same text here"), (3, "same text here")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs.where("doc_id = 3")).collect()) == [(3, 1, 3, True)] * 2
    assert near_duplicates(docs).where("doc_id is null").collect()[0].kept
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents(spark, root):
    folder = f"{root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = near_dedup.near_duplicate_report(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows, 4)
