"""A small hand-checked chat, from raw export lines to every original report.

The chat below is made up for this test: invented names, an invented phone
number and invented text. Expected values were worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatlens.operators import activity, words
from chatlens.sources import exports

LRM, LRE, PDF = "\u200e", "\u202a", "\u202c"
PHONE = f"{LRE}+00 000 0001{PDF}"

GOLDEN_LINES = [
    "30.11.16, 09:00:00: Ada: Hallo Welt!",
    "30.11.16, 09:10:00: Bo: hallo, Ada",
    "zweite Zeile",
    f"01.12.16, 09:30:00: Ada: <{LRM}Bild weggelassen>",
    f"01.12.16, 18:00:00: {PHONE}: Plan: Kaffee-Pause?",
    "07.12.16, 18:15:00: Ada: ...",
    "07.12.16, 23:59:59: Ada: HALLO “Welt” hallo",
    f"02.01.17, 00:00:00: Ada: <{LRM}Audio weggelassen>",
    f"05.02.17, 18:00:00: Bo: <{LRM}Video weggelassen>",
    "05.02.17, 18:00:30: Adam: Grüße",
    "05.02.17, 18:01:00: Bo: Kaffee",
]


def lines_df(spark, lines, file_id=1, chat_id="chat-a"):
    rows = [(file_id, chat_id, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, exports.EXPORT_LINES_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    aliases = spark.createDataFrame([(PHONE, "Bo")], exports.SENDER_ALIASES_SCHEMA)
    return exports.ingest_messages(lines_df(spark, GOLDEN_LINES), aliases, block_lines=4).cache()


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_messages(golden):
    assert golden.count() == 10
    bo = golden.filter(F.col("line_no") == 2).first()
    assert bo.body == "hallo, Ada\nzweite Zeile"
    assert golden.filter(F.col("line_no") == 5).first().sender == "Bo"


def test_counts(golden):
    assert as_set(activity.messages_per_sender(golden)) == {("Ada", 5), ("Adam", 1), ("Bo", 4)}
    assert as_set(activity.messages_per_sender_type(golden)) == {
        ("Ada", "IMAGE", 1),
        ("Ada", "TEXT", 3),
        ("Ada", "VOICE", 1),
        ("Adam", "TEXT", 1),
        ("Bo", "TEXT", 3),
        ("Bo", "VIDEO", 1),
    }


def test_words(golden):
    assert as_set(words.word_counts(golden)) == {
        ("ada", 1), ("grüße", 1), ("hallo", 4), ("kaffee", 2), ("pause", 1),
        ("plan", 1), ("welt", 2), ("zeile", 1), ("zweite", 1),
    }
    assert as_set(words.word_counts(golden, ".a....")) == {("kaffee", 2)}
    assert as_set(words.word_counts_by_sender(golden, "[hk]a.*")) == {
        ("hallo", "Ada", 3), ("hallo", "Bo", 1), ("kaffee", "Bo", 2),
    }
    days = {(w, s, str(d), n) for w, s, d, n in words.word_counts_by_sender_day(golden, "kaffee").collect()}
    assert days == {("kaffee", "Bo", "2016-12-01", 1), ("kaffee", "Bo", "2017-02-05", 1)}
    first = words.first_word_use(golden, "kaff.*").collect()
    assert [(r.word, r.sender, str(r.ts)) for r in first] == [("kaffee", "Bo", "2016-12-01 18:00:00")]
    # Ties on time go to the earlier occurrence in file order.
    assert words.first_word_use(golden, "[kp]a.*").first().word == "kaffee"
    assert words.first_word_use(golden, "wel").count() == 0
    assert words.first_word_use(golden, "Hallo").count() == 0


def test_averages(golden):
    assert as_set(activity.avg_words_per_message(golden)) == {("Ada", 1.667), ("Adam", 1.0), ("Bo", 2.667)}
    assert as_set(activity.avg_gap_minutes(golden)) == {("Ada", 11750.0), ("Bo", 32340.0)}
    assert as_set(activity.avg_messages_by_hour(golden, 68)) == {
        ("00", 0.01471), ("09", 0.04412), ("18", 0.07353), ("23", 0.01471),
    }
    assert as_set(activity.avg_messages_by_weekday(golden)) == {("1", 3.0), ("2", 1.0), ("4", 2.0), ("5", 2.0)}
    assert as_set(activity.avg_daily_messages_by_sender(golden, 68)) == {
        ("Ada", 0.07353), ("Adam", 0.01471), ("Bo", 0.05882),
    }


def test_trend_and_busiest_days_in_order(golden):
    trend = [tuple(r) for r in activity.monthly_trend(golden).collect()]
    assert trend == [
        ("Ada", "1116", 1, "0"),
        ("Ada", "1216", 3, "2"),
        ("Ada", "0117", 1, "-0,6667"),
        ("Adam", "0217", 1, "0"),
        ("Bo", "1116", 1, "0"),
        ("Bo", "1216", 1, "0"),
        ("Bo", "0217", 2, "0"),
    ]
    days = [tuple(r) for r in activity.busiest_days(golden).collect()]
    assert days == [
        ("05022017", 3), ("30112016", 2), ("01122016", 2), ("07122016", 2), ("02012017", 1),
    ]


def test_sender_filter(golden):
    assert activity.filter_sender(golden, "Ada").count() == 6
    assert activity.filter_sender(golden, "ada").count() == 0
    assert activity.filter_sender(golden, "").count() == 10


def test_bad_arguments_fail_before_any_job(golden):
    with pytest.raises(ValueError):
        activity.avg_messages_by_hour(golden, 0)
    with pytest.raises(ValueError):
        activity.avg_daily_messages_by_sender(golden, -3)
    with pytest.raises(ValueError):
        words.word_counts_by_sender(golden, None)
