"""The corpus pipeline on a few documents made for the test."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from keypool.llm.common import new_dir

EN = "the quick brown fox jumps over the lazy dog and runs into the dark green forest near {} river where it sleeps until morning"
FR = "le petit chat noir dort sur la table de la cuisine pendant que {} prépare un grand gâteau au chocolat pour les enfants"
ITEM = "zeta eta theta iota kappa lambda mu nu xi omicron pi rho"


def test_every_decision_takes_effect(spark):
    folder = new_dir(spark, "pipeline-test")
    line = "\nSubscribe to our newsletter today"
    texts = {1: EN.format("the"), 2: EN.format("the").upper(), 3: FR.format("Anne") + line, 4: "the fox said " + ITEM + " to the dog", 5: None, 6: "12 34", 7: "the dog and the fox" + line, 8: "the cat" + line}
    rows = [(i, t, "fr" if i == 3 else "en", "s", len(t or ""), "extra", "x", "y") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, keys string, holder string, dropped_id string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    stage = docs
    for _, apply in corpus_pipeline.STAGES[:-1]:
        stage = apply(spark, stage, folder)
        assert stage.columns == docs.columns
    kept = {r.doc_id: r.text for r in stage.collect()}
    assert kept == {1: texts[1], 3: FR.format("Anne"), 7: "the dog and the fox", 8: texts[8]}
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in result} == set(kept) and all(r.exact and r.n_tokens == len(r.token_ids) for r in result)


def test_python_gets_documents_in_small_batches(spark):
    count = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame([(1, "the cat")], "doc_id long, text string"), "")
    assert max(r.n for r in spark.range(0, 2000, 1, 1).mapInArrow(count, "n long").collect()) <= 500


def test_no_documents(spark):
    folder = new_dir(spark, "pipeline-test")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
