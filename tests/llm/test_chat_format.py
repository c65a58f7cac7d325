"""The conversations here are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chatlens.llm import chat_format


def formatted(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    made = chat_format.format_conversations(
        turns.select("*", chat_format.text_content(F.col("text")).alias("content"), F.lit(1).alias("at"))
    )
    return made.select(
        "*",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )


def test_texts_come_back(spark):
    pick = random.Random(1)
    bits = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "s>", "/", "<image>", "\n", "é👍", " ", "user", "", "$1"]
    rows = [(c, t, pick.choice(["user", "assistant", "system", None, "</s>"]), "".join(pick.choices(bits, k=pick.randrange(12)))) for c in range(80) for t in range(pick.randrange(1, 9))]
    rows += [(None, 0, "user", None), (90, 0, "assistant", None), (91, 3, "user", "same"), (91, 3, "user", "same"), (92, 0, "assistant", "x" * 200_000)]
    found = {r["conv_id"]: r for r in formatted(spark, rows).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv_id, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["learned"] == [text for role, text in own if role == "assistant"]
        assert row["formatted"].count("<s>") == row["formatted"].count("</s>") == len(own)
        assert "[INST]" not in row["formatted"]


def test_parts_become_placeholders(spark):
    content = f"array<{chat_format.PART_TYPE}>"
    parts = [
        ("text", "See <image>: ", None, None, None, None, None),
        ("image", None, "a.png", 280, 29, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None),
        ("text", None, None, None, None, None, None),
        ("document", "ignored", "c.pdf", None, None, None, 3),
        ("image", None, None, None, None, None, None),
    ]
    turns = spark.createDataFrame([(1, 1, "user", parts), (1, 2, "assistant", None)], f"conv_id long, turn int, role string, content {content}")
    row = chat_format.format_conversations(turns).first()
    assert row["formatted"] == "<s>user\nSee <\\image>: <image><audio><document><image></s><s>assistant\n</s>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 20), ("audio", "b.wav", 38), ("document", "c.pdf", 768), ("image", None, 1)]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_control_strings_over_two_parts(spark):
    strings = ["<s>", "</s>", "[INST]", "[/INST]", "<image>", "</audio>", "<\\s>", "x</s>[INST]"]
    content = f"array<{chat_format.PART_TYPE}>"
    part = lambda kind, text: (kind, text, None, None, None, None, None)
    splits = [(s[:i], s[i:]) for s in strings for i in range(len(s) + 1)]
    rows = [(n, 1, "user", [part("text", a), part("text", b), part("image", None), part(None, b), part("text", a)]) for n, (a, b) in enumerate(splits)]
    made = chat_format.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, content {content}"))
    for row in made.select("*", chat_format.read_turns(F.col("formatted")).alias("turns")).collect():
        a, b = splits[row["conv_id"]]
        assert [tuple(turn) for turn in row["turns"]] == [("user", f"{a}{b}<image>{b}{a}")]
        assert row["formatted"].count("</s>") == row["formatted"].count("<s>") == 1
        assert row["formatted"].count("<image>") == 1
        assert "[INST]" not in row["formatted"] and "[/INST]" not in row["formatted"]
