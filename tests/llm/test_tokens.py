"""Token files and byte-level BPE against the libraries' own results on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keypool.llm import byte_bpe, token_files
from keypool.llm.common import new_dir, tokenizer_file
from keypool.llm.pieces import safe_parts

TEXTS = [
    None,
    "",
    "  two  spaces \n new line\n\n\tTab 's it's don't <|endoftext|>",
    "one  <|endoftext|>  two<|endoftext|> three",
    "Größe, naïve café 123,45 … 日本語 🙂🙂  end ",
    "a \u00a0b \u2003 c\x1cd \x85 e\r\n f",
    "end. end... _end_ can't' 12% x²! e\u0301! .. 's? don't's \u0301. a\u00a0.",
    "same words same words\nsame words",
    "same words same words\nsame words",
    "word " * 30_000,
    "x" * 20_000,
    " ",
]
DOCS = [(None if i == 5 else i, t, "extra") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, ids string").repartition(3)


def test_token_files_hold_the_library_ids_in_document_order(spark, docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, new_dir(spark, "test"), path, length=64)
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, _) in zip(rows, sorted(DOCS, key=lambda d: -1 if d[0] is None else d[0]), strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_sequences_are_views_of_the_mapped_file(spark, docs):
    path = new_dir(spark, "test")
    files = token_files.write_token_files(docs.where("doc_id < 5"), path, tokenizer_file("byte_bpe_50k.json"), length=32)
    reader = token_files.open_sequences(files[0][0].removeprefix("file://"))
    batch = reader.get_batch(0)
    ids = batch.column("input_ids").flatten().to_numpy(zero_copy_only=True).reshape(-1, 32)
    assert ids.dtype == np.uint16 and len(ids) == batch.num_rows
    real = batch.column("real").flatten().to_numpy(zero_copy_only=False)
    assert real.any() and not real[int(real.sum()) :].any()


def test_no_documents_no_files(spark, docs):
    files = token_files.write_token_files(docs.limit(0), new_dir(spark, "test"), tokenizer_file("byte_bpe_50k.json"))
    assert files == [] and token_files.read_token_files(spark, files).count() == 0


def test_bpe_ids_equal_the_library_and_decode_to_the_text(docs):
    ranks = tokenizer_file(byte_bpe.RANKS)
    whole = byte_bpe.encoding(ranks)
    coded = byte_bpe.encode_documents(docs.withColumn("token_ids", F.lit(1)), ranks)
    rows = coded.withColumn("data", byte_bpe.decode(F.col("token_ids_"), ranks)).collect()
    assert len(rows) == len(DOCS)
    for row in rows:
        assert row.token_ids_ == whole.encode_ordinary(row.text or "")
        assert bytes(row.data) == (row.text or "").encode()


def test_null_and_empty_ids_decode_to_null_and_no_bytes(spark):
    ranks = tokenizer_file(byte_bpe.RANKS)
    ids = spark.createDataFrame([(0, None), (1, []), (2, [64, 65]), (3, None)], "n int, ids array<int>").coalesce(1)
    data = [r.data and bytes(r.data) for r in ids.orderBy("n").select(byte_bpe.decode(F.col("ids"), ranks).alias("data")).collect()]
    assert data == [None, b"", byte_bpe.encoding(ranks).decode_bytes([64, 65]), None]


def test_cuts_of_long_texts_keep_every_character():
    text = "some words,  and\n gaps " * 50
    parts = safe_parts(text, 40)
    assert "".join(parts) == text and len(parts) > 10
    assert all(p[0] == " " and not p[1].isspace() for p in parts[1:])


@pytest.mark.parametrize("blank", ["\n", " ", "\u00a0\t"])
def test_very_long_white_space(blank):
    bpe = byte_bpe.encoding(tokenizer_file(byte_bpe.RANKS))
    for text in ("a{}b", "a.{} b 1", "{}", "x{}", "{}y{}\n z"):
        text = text.replace("{}", blank * 6_000 + blank * 6_000)
        assert byte_bpe.part_ids(bpe, text) == bpe.encode_ordinary(text)
    text = "a" + blank * 1_000_000 + "b"
    assert bpe.decode(byte_bpe.part_ids(bpe, text)) == text


def test_jobs_cover_every_document(spark, root):
    folder = os.path.join(root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    index = token_files.token_file_index(spark, folder).collect()
    trip = byte_bpe.byte_bpe_round_trip(spark, folder).collect()
    assert {r.doc_id for r in index} == {r.doc_id for r in trip} == set(texts)

    from tokenizers import Tokenizer

    whole, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    for row in sorted(index, key=lambda r: r.doc_id):
        ids = np.array([*whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
