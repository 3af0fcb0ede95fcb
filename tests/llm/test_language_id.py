"""Language identification: the forward sum against all segmentations, and held-out accuracy."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from keypool.llm import language_id as lid
from keypool.llm.common import tokenizer_file


def all_ways(word, chances):
    if not word:
        return 1.0
    return sum(chances[word[:n]] * all_ways(word[n:], chances) for n in range(1, len(word) + 1) if word[:n] in chances)


def test_forward_sums_every_segmentation():
    pieces = [bytes([b]) for b in b"abc "] + [b"ab", b"bc", b" a", b"abc", b"abcabcabcab"]
    chances = np.linspace(0.05, 0.3, len(pieces))[:, None]
    finder, table = lid.Pieces(pieces), np.vstack([chances, [[0]]])
    for word in (b" abc", b"aabcab", b"c", b"cabcabcabcabc"):
        (at, rows), = lid.by_length([word])
        sums, scale = lid.forward(finder.ending(rows), table)
        assert math.isclose(sums[0, -1, 0], all_ways(word, dict(zip(pieces, chances[:, 0])))) and scale == 0


def test_long_words_are_scored_whole():
    pieces, table = [b"a", b"b", b"ab"], np.array([[0.001, 0.002], [0.003, 0.001], [0.005, 0.004], [0, 0]])
    word = b"ab" * 2000
    sums, scale = lid.forward(lid.Pieces(pieces).ending(next(lid.by_length([word]))[1]), table)
    # Every "ab" is one piece or two.
    assert np.allclose(np.log(sums[0, -1]) + scale[0], 2000 * np.log([0.005 + 0.001 * 0.003, 0.004 + 0.002 * 0.001]))


def test_only_letters_make_words():
    assert lid.words_of("½ ² Ⅷ _ 12 ٣") == []
    assert lid.words_of("Ab½c d_e Ñandú 日本" + "x" * 40) == ["ab", "c", "d", "e", "ñandú", "日本" + "x" * 40]


def test_held_out_accuracy(spark, root):
    folder = os.path.join(root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = lid.document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    judged = [truth[r.doc_id] == r.lang_pred for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 100 and sum(judged) / len(judged) > 0.97


def test_odd_texts_and_no_labels(spark):
    texts = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("text", None), ("", "en"), ("123 ...", "fr")]
    docs = spark.createDataFrame([(*t, 1.0) for t in texts], "text string, lang string, score double")
    model = lid.learn_languages(docs, tokenizer_file(lid.VOCABULARY))
    assert model.languages == ["en", "fr"]
    odd = texts[:2] + [("THE DOG " * 40_000, ""), ("x" * 100_000, ""), ("日本語", "")]
    found = model.predict([t for t, _ in odd])
    assert [lang for lang, _ in found[:3]] == ["en", "fr", "en"] and all(0 <= s <= 1 for _, s in found)
    rows = docs.select(lid.language(F.col("text"), model).alias("x")).collect()
    assert [r.x.lang for r in rows[2:]] == ["und", rows[3].x.lang, "und", "und"] and rows[2].x.score == 0
    untaught = lid.learn_languages(docs.limit(0), tokenizer_file(lid.VOCABULARY))
    assert untaught.predict(["some text"]) == [("und", 0.0)]
