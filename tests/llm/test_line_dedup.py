"""Line dedup against a direct count of every line."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from keypool.llm import line_dedup
from keypool.llm.line_dedup import BloomFilter, FilterSizes, dedup_lines, filter_sizes, line_dedup_report, repeated_lines

COMMON = "  This Line Is In Many Documents\t"
ROWS = [(i, f"own line number {i} of this text\n{COMMON if i % 2 else COMMON.lower()}\nshort\n{COMMON}\x0b", "x") for i in range(40)]
ROWS += [
    (100, None, "x"),
    (101, "", "x"),
    (102, "\n\n", "x"),
    (103, "only twice in the documents, é", "x"),
    (104, "only twice in the documents, é", "x"),
    (105, "case of É counts in this line\n" * 3, "x"),
    (106, "case of é counts in this line", "x"),
    (107, "case of é counts in this line\r", "x"),
    (None, f"{COMMON}\ncase of é counts in this line", "x"),
    (108, "very long line " * 20_000, "x"),
]


def expected(rows, min_docs=3, shortest=20):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    order = lambda doc_id: -1 if doc_id is None else doc_id
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    drop = lambda doc_id, k: len(k) >= shortest and len(holders[k]) >= min_docs and order(doc_id) != max(holders[k])
    made = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not drop(doc_id, key(x))]
        made[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return made


def test_matches_direct_count(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keys string").repartition(6)
    found = {r.doc_id: tuple(r)[1:] for r in dedup_lines(docs).collect()}
    assert found == expected(ROWS)


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_never_forgets():
    hashes = np.random.default_rng(2).integers(0, 2**63, 5000).astype(np.uint64)
    seen = BloomFilter(1 << 18)
    seen.add(hashes[:2500])
    assert seen.has(hashes[:2500]).all() and seen.has(hashes[2500:]).mean() < 0.05


def test_full_filters_change_nothing(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keys string").repartition(6)
    exact, full = ({(r.doc_id, *sorted(r["keys"])) for r in repeated_lines(docs, 3, 20, sizes).collect()} for sizes in (None, FilterSizes(3, 8, 8)))
    assert exact == full and len(exact) > 40


def test_slices_follow_the_size_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "ONCE_BITS", 1 << 10)
    docs = spark.createDataFrame([("a line of the text\n" * 1000,)] * 20, "text string")
    few, many = filter_sizes(docs.limit(10), 20), filter_sizes(docs, 20)
    assert many.slices == pytest.approx(2 * few.slices, rel=0.01)
    assert max(few.once, many.once) <= (1 << 10) + 8


@pytest.mark.parametrize("size", ["sf0.01"])
def test_report_on_documents(spark, root, size):
    import hashlib

    rows = [tuple(r) for r in spark.read.parquet(f"{root}/{size}/documents.parquet").select("doc_id", "text").collect()]
    wanted = {k: (n, d, hashlib.sha256(t.encode()).hexdigest()) for k, (t, n, d) in expected(rows).items()}
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup_report(spark, f"{root}/{size}").collect()} == wanted
