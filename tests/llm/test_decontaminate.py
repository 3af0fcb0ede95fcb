"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import re
from collections import defaultdict

from keypool.llm.decontaminate import find_contamination


def split(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs, items):
    windows = defaultdict(set)
    for item_id, text in items:
        own = split(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(item_id)
    sizes = {len(w) for w in windows}
    made = {}
    for doc_id, text, *_ in docs:
        own, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (window := tuple(own[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[window]
        made[doc_id] = (len(own), len(hit), sorted(str(x) for x in found if x is not None))
    return made


def check(spark, docs, items):
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_words int").repartition(4)
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(frame, tests).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected(docs, items)


PASSAGE = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def test_odd_texts(spark):
    docs = [
        (1, PASSAGE), (2, "start, " + PASSAGE.upper() + "! end"), (3, " ".join(PASSAGE.split()[:9])), (4, " ".join(PASSAGE.split()[2:12])),
        (5, None), (6, ""), (7, "..."), (8, "a a " * 300), (9, "x " * 50_000 + PASSAGE), (10, "tiny item here"), (11, "École one é É two"),
        (12, "école one é é two"), (None, PASSAGE), (13, (PASSAGE + " ") * 30), (14, "word"), (15, "K K two"),
    ]
    items = [
        (1, PASSAGE), (1, PASSAGE), (20, PASSAGE + " more"), (3, None), (4, ""), (5, "a a a a a a a a a a a a"), (6, "Tiny item"), (7, "École ONE é É two"),
        (None, "x " * 12), (8, "word"), (9, "?!"),
    ]
    check(spark, docs, items)


def test_capital_greek_words_with_other_punctuation(spark):
    passage = "ΟΔΟΣ ΛΟΓΟΣ ΝΟΜΟΣ ΤΟΠΟΣ ΧΡΟΝΟΣ ΚΟΣΜΟΣ ΦΙΛΟΣ ΗΛΙΟΣ ΔΡΟΜΟΣ ΠΟΝΟΣ ΑΒ"
    docs = [(1, passage.replace(" ", ".")), (2, "ΤΙΤΛΟΣ.ΑΒ")]
    items = [(1, passage), (2, "ΤΙΤΛΟΣ ΑΒ")]
    assert [n_hit for _, n_hit, _ in expected(docs, items).values()] == [11, 2]
    check(spark, docs, items)


def test_no_items_or_documents(spark):
    check(spark, [(1, PASSAGE)], [])
    check(spark, [], [(1, PASSAGE)])


def test_documents(spark, root):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{root}/sf0.01/{name}.parquet").select(*columns).collect()]
    check(spark, read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
