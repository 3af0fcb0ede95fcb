"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import fresh_name, read_table, tokenizer_file
from keypool.llm.pieces import safe_parts

RANKS = "byte_bpe_multi_50k.tiktoken"
# The pattern that splits a text before merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 50_000  # characters from which a text is encoded in parts
# A run of white space too long for the library's pattern matcher, but for a last
# character that something follows: the pattern takes the run as one match.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANK = re.compile(rf"(?<!{BLANK}){BLANK}{{10000,}}(?:\Z|(?={BLANK}))")


@lru_cache(maxsize=2)
def encoding(path: str):
    """The ``tiktoken`` encoding of a rank file, loaded once per Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    """The bytes of every id of a rank file, in order of the ids."""
    bpe = encoding(path)
    return pa.array(map(bpe.decode_single_token_bytes, range(bpe.n_vocab)), pa.large_binary())


def part_ids(bpe, part: str) -> list[int]:
    """The ids of a text; very long white space is merged without the pattern."""
    ids, at = [], 0
    for blank in LONG_BLANK.finditer(part) if len(part) >= 10_000 else ():
        ids += bpe.encode_ordinary(part[at : blank.start()]) + bpe._encode_single_piece(blank[0])
        at = blank.end()
    return ids + bpe.encode_ordinary(part[at:])


def encode(text: Column, ranks: str) -> Column:
    """The token ids of ``text`` (array of int); null gives an empty array.

    A long text is encoded in parts cut where the pattern splits anyway, which
    bounds the work on one string and leaves the ids as they are.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe, found = encoding(ranks), []
        for text in texts:
            parts = safe_parts(text.as_py() or "", LONG)
            found.append(np.concatenate([np.array(part_ids(bpe, part), np.int32) for part in parts]))
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found) if found else [], pa.int32()))

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that ``ids`` stand for (binary); null gives null.

    Bytes, not text: an id can end inside a character.
    """

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        pieces = pa.LargeListArray.from_arrays(lists.offsets.cast(pa.int64()), token_bytes(ranks).take(lists.values))
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
        return pc.if_else(lists.is_valid(), joined, None)

    return data(ids)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with its token ids in a further column ``token_ids``.

    Should ``docs`` have a column of that name, the new one gets a trailing
    underscore.
    """
    return docs.withColumn(fresh_name(docs, "token_ids"), encode(F.col("text"), ranks))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all ``documents`` and decode the ids again.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded bytes).
    """
    ranks = tokenizer_file(RANKS, tokenizer_dir)
    coded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.col("token_ids")
    return coded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(ids, ranks), 256).alias("decoded_sha256"),
    )
