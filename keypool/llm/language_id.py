"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of one fixed public
vocabulary.  A word's probability is the sum, over all ways to cut it into
pieces, of the product of their probabilities; a forward pass computes it
without listing the ways.  The language with the most probable words wins.

Words are runs of letters, lower-cased, with a space in front.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import read_table, text_groups, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
SAMPLE = 300  # documents about, per language, that the probabilities are learned from
ROUNDS = 4  # of expectation maximisation
UNSEEN = 0.02  # count added to every piece
TAUGHT_BYTES = 64  # longest word that the probabilities are learned from
RESCALE = 16  # bytes after which a word's sums are brought back to about 1
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> list[bytes]:
    """All single bytes and all pieces of a rank file."""
    with open(path, "rb") as lines:
        return sorted({bytes([b]) for b in range(256)} | {base64.b64decode(line.split()[0]) for line in lines})


class Pieces:
    """Finds the pieces of a vocabulary inside many words at once, by 64-bit hashes."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.tables = {}
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            keys = np.zeros(len(own), np.uint64)
            for column in np.frombuffer(b"".join(pieces[i] for i in own), np.uint8).reshape(-1, length).T:
                keys = keys * FACTOR + column + np.uint64(1)
            order = np.argsort(keys)
            self.tables[length] = keys[order], own[order]

    def ending(self, words: np.ndarray) -> np.ndarray:
        """For words of one length (rows of bytes) the numbers of their pieces.

        The entry [word, stop, length - 1] is the piece of that length before
        ``stop``, or ``size`` for no piece.
        """
        width = words.shape[1]
        longest = min(width, max(self.tables))
        found = np.full((len(words), width + 1, longest), self.size, np.int32)
        keys = np.zeros(words.shape, np.uint64)
        for length in range(1, longest + 1):
            keys = keys[:, : width - length + 1] * FACTOR + words[:, length - 1 :] + np.uint64(1)
            if length in self.tables:
                known, numbers = self.tables[length]
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found[:, length:, length - 1] = np.where(known[at] == keys, numbers[at], self.size)
        return found


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of bytes, with their places in ``words``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(-1, length).astype(np.uint64)


def forward(numbers: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed probability of all segmentations up to each position, and its scale.

    ``numbers`` are those of :meth:`Pieces.ending`; ``chances`` has a row per
    piece (the last, for no piece, is 0) and a column per language.  A word's
    probability is its last sum times e to its scale, which is 0 for words of
    up to ``TAUGHT_BYTES`` bytes.
    """
    words, stops, longest = numbers.shape
    sums, scale = np.ones((words, stops, chances.shape[1])), np.zeros((words, 1))
    for stop in range(1, stops):
        reach = min(stop, longest)
        before = sums[:, stop - reach : stop][:, ::-1]
        sums[:, stop] = np.einsum("wpl,wpl->wl", before, chances[numbers[:, stop, :reach]])
        if stops > TAUGHT_BYTES + 1 and stop % RESCALE == 0:
            most = np.maximum(sums[:, stop].max(axis=1, keepdims=True), 1e-300)
            sums[:, max(0, stop + 1 - longest) : stop + 1] /= most[:, None]
            scale += np.log(most)
    return sums, scale


def learn_pieces(words: list[bytes], counts: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Piece probabilities that make ``words`` likely, by expectation maximisation."""
    finder = Pieces(pieces)
    groups = [(at, finder.ending(rows)) for at, rows in by_length(words) if rows.shape[1] <= TAUGHT_BYTES]
    chances = np.full(len(pieces) + 1, 1 / len(pieces))
    chances[-1] = 0
    for _ in range(ROUNDS):
        expected = np.full(len(pieces) + 1, UNSEEN)
        for at, numbers in groups:
            _, stops, longest = numbers.shape
            before = forward(numbers, chances[:, None])[0][:, :, 0]
            after = np.zeros_like(before)
            after[:, -1] = counts[at] / np.maximum(before[:, -1], 1e-300)
            for stop in range(stops - 1, 0, -1):
                reach = min(stop, longest)
                own = numbers[:, stop, :reach]
                weight = chances[own] * after[:, stop, None]
                after[:, stop - reach : stop] += weight[:, ::-1]
                expected += np.bincount(own.ravel(), (weight * before[:, stop - reach : stop][:, ::-1]).ravel(), len(expected))
        chances = expected / expected[:-1].sum()
        chances[-1] = 0
    return chances[:-1]


def words_of(text: str | None) -> list[str]:
    words = WORD.findall((text or "").lower())
    if not words or "".join(words).isalpha():
        return words
    # Signs like fractions and Roman numerals match as well, but aren't letters.
    return ["".join(run) for word in words for letters, run in groupby(word, str.isalpha) if letters]


@dataclass
class LanguageModel:
    """Languages, pieces, and the probability of each piece in each language."""

    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray
    limit: int = 250_000  # words whose scores are kept
    known: dict[str, int] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "finder": None, "scores": None}

    def _learn_words(self, words: list[str]) -> None:
        if not self.known or len(self.known) + len(words) > self.limit:
            self.finder = Pieces(self.pieces)
            self.known, self.scores = {}, np.zeros((0, len(self.languages)))
        new = list(dict.fromkeys(w for w in words if w not in self.known))
        scores = np.zeros((len(new), len(self.languages)))
        chances = np.vstack([self.chances, np.zeros(len(self.languages))])
        for at, rows in by_length([b" " + w.encode() for w in new]):
            for start in range(0, len(at), 4096):
                sums, scale = forward(self.finder.ending(rows[start : start + 4096]), chances)
                scores[at[start : start + 4096]] = np.log(np.maximum(sums[:, -1], 1e-300)) + scale
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.vstack([self.scores, scores])

    def predict(self, texts: list[str | None], chars: int = 1_000_000) -> list[tuple[str, float]]:
        """Language and its share of the probability, for each text."""
        found, at = [], 0
        while at < len(texts):
            lists, size = [], 0
            while at < len(texts) and size < chars:
                lists.append(words_of(texts[at]))
                size += len(texts[at] or "")
                at += 1
            missing = {w for words in lists for w in words if w not in self.known}
            if missing:
                if len(self.known) + len(missing) > self.limit:
                    self.known, missing = {}, {w for words in lists for w in words}
                self._learn_words(sorted(missing))
            for words in lists:
                if not words or not self.languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                total = self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(total.argmax())
                found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found


def learn_languages(labelled: DataFrame, vocabulary_file: str, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``labelled`` (text, lang), about ``sample`` rows per language.

    Rows without a language or text teach nothing; without any row the model
    knows no language and calls every text ``und``.  Each language is learned
    in a task of its own from its word counts.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen = labelled.sampleBy("lang", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=7)

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    def learn(words: pd.DataFrame) -> pd.DataFrame:
        pieces = vocabulary(vocabulary_file)
        chances = learn_pieces([b" " + w.encode() for w in words["word"]], words["count"].to_numpy(float), pieces)
        used = np.flatnonzero(chances > 1.5 * chances.min())
        return pd.DataFrame({"lang": words["lang"].iloc[0], "piece": [pieces[i] for i in used], "chance": chances[used], "rest": chances.min()})

    counts = chosen.select("lang", F.explode(split("text")).alias("word")).groupBy("lang", "word").count()
    learned = counts.groupBy("lang").applyInPandas(learn, "lang string, piece binary, chance double, rest double").toPandas()
    languages = sorted(learned["lang"].unique())
    pieces = vocabulary(vocabulary_file)
    number = {p: i for i, p in enumerate(pieces)}
    chances = np.zeros((len(pieces), len(languages)))
    for i, language in enumerate(languages):
        own = learned[learned["lang"] == language]
        chances[:, i] = own["rest"].iloc[0]
        chances[[number[bytes(p)] for p in own["piece"]], i] = own["chance"]
    return LanguageModel(languages, pieces, chances)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang (``und`` for null or text without letters) and score (0 to 1)."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [x for group in text_groups(texts) for x in model.predict(group)]
        langs, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept out of learning to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every row of ``documents``.

    Columns: doc_id, held_out (not learned from), lang_pred, score.
    """
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))), tokenizer_file(VOCABULARY, tokenizer_dir))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
