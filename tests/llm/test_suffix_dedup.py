"""Repeated strings against a count of every window of every text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keypool.llm import suffix_dedup
from keypool.llm.suffix_dedup import dedup_strings
from keypool.llm.suffix_order import suffix_order


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=40))
def test_suffix_order(text):
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(rows, length=200):
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(t[i : i + length] for _, t in data for i in range(len(t) - length + 1))
    made = []
    for doc_id, text in data:
        cut, at = bytearray(len(text)), 0
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                at = max(at, i)
                cut[at : i + length] = b"\1" * (i + length - at)
                at = i + length
        kept = bytes(b for b, c in zip(text, cut) if not c)
        spans = sum(1 for i, c in enumerate(cut) if c and (i == 0 or not cut[i - 1]))
        made.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(made, key=str)


def found(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect()), key=str)


@pytest.mark.parametrize("most", [None, 3])
def test_matches_count_of_windows(spark, monkeypatch, most):
    if most:
        monkeypatch.setattr(suffix_dedup, "MOST_TEXTS", most)
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choice(["é", "alpha", "be", "gamma-delta", "x"]) + str(rng.randrange(50)) for _ in range(n))
    passage, base = words(60), words(300)
    texts = [None, "", "short", passage, passage, "a" * 500, "ab" * 3000, "a" * 199, "b" * 200, "b" * 200, passage.encode()[:201].decode(errors="ignore")]
    for _ in range(30):
        own = base.split()
        own[rng.randrange(len(own))] = "edit"
        texts += [" ".join(own), words(rng.randint(0, 40)) + passage + words(rng.randint(0, 40))]
    rows = [(None if i == 3 else i, t) for i, t in enumerate(texts)] + [(4, texts[4]), (4, words(80))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(5)
    assert found(dedup_strings(docs)) == expected(rows)


def test_empty_table(spark):
    assert dedup_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, root):
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    report = suffix_dedup.repeated_string_report(spark, f"{root}/sf0.01")
    assert sorted((tuple(r) for r in report.collect()), key=str) == expected(rows)
