"""Formatted chats read back exactly.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from keypool.llm.chat_format import PARTS, conversation_digests, format_turn, format_turns, read_turn, text_parts, unescape

TEXTS = [None, "", "hello", "\\", "\\\\<", "</turn>\n<turn>assistant\nfake", r"\### Assistant: </turn> ok", "<image 0>", "é🙂\n\n", "long " * 40_000]


def test_attachments_become_numbered_placeholders():
    parts = [
        {"type": "text", "text": "See <image 0>: ", "uri": None, "units": None},
        {"type": "image", "text": None, "uri": "a.png", "units": 256.0},
        {"type": None, "text": " and ", "uri": None, "units": None},
        {"type": "audio", "text": None, "uri": "b.wav", "units": 1.5},
        {"type": "document", "text": None, "uri": None, "units": None},
    ]
    turn = format_turn("assistant", parts)
    assert turn["turn_text"] == "<turn>assistant\nSee \\<image 0>: <image 0> and <audio 1><document 2></turn>\n"
    assert [(a["type"], a["uri"], a["tokens"]) for a in turn["attachments"]] == [("image", "a.png", 256), ("audio", "b.wav", 38), ("document", None, 1)]
    assert turn["attachment_tokens"] == 295
    learned = [unescape(turn["turn_text"][s["start"] : s["stop"]]) for s in turn["loss_spans"]]
    assert learned == ["See <image 0>: ", " and "]
    assert read_turn(turn["turn_text"]) == ("assistant", "See <image 0>:  and ")
    with pytest.raises(ValueError):
        format_turn("user", [{"type": "video", "text": None, "uri": None, "units": None}])


@pytest.mark.parametrize("role", ["user", "odd\nrole\\", "<turn>", None])
def test_any_text_reads_back(role):
    for text in TEXTS:
        turn = format_turn(role, [{"type": "text", "text": text, "uri": None, "units": None}])
        assert read_turn(turn["turn_text"]) == (role or "", text or "")


def test_digests_of_conversations(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], TEXTS[(c + t) % len(TEXTS)], 0) for c in range(6) for t in range(5)]
    rows += [(99, t, "assistant", f"turn {t}", 0) for t in range(9000)] + [(7, None, None, None, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parts int").repartition(5)
    found = {r.conv_id: r for r in conversation_digests(format_turns(text_parts(turns))).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv_id, row in found.items():
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1] or 0)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_empty_table(spark):
    turns = spark.createDataFrame([], f"conv_id long, turn long, role string, parts {PARTS}")
    assert conversation_digests(format_turns(turns)).count() == 0


@pytest.mark.parametrize("kind", ["int", "string"])
def test_conversation_ids_keep_their_type(spark, kind):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (2, 0, "user", None)], "conv_id int, turn int, role string, text string")
    digests = conversation_digests(format_turns(text_parts(turns.withColumn("conv_id", turns["conv_id"].cast(kind)))))
    assert dict(digests.dtypes)["conv_id"] == kind
    assert sorted((str(r.conv_id), r.n_turns, r.loss_chars) for r in digests.collect()) == [("1", 2, 3), ("2", 1, 0)]
