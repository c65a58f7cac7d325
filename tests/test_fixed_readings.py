"""Values that depend on declared types, time zones, rare inputs and the way files are split.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
from collections import Counter

import pytest

from chatlens.__main__ import main
from chatlens.operators import approx, word_vectors, words
from chatlens.plans import maintenance, tables
from chatlens.sinks.writers import write_csv, write_text
from chatlens.sources import export_texts, exports
from chatlens.sources.feed import MESSAGE_FEED_SCHEMA
from table_checks import data_dir

AT = dt.datetime(2016, 3, 27, 2, 30)


def messages(spark, rows):
    full = [(1, i + 1, r[0], AT + dt.timedelta(minutes=i), r[1], r[2], "TEXT") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, exports.MESSAGES_SCHEMA)


@pytest.fixture()
def in_zone(spark):
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_chat_ids_stay_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "messages")
    maintenance.write_messages_partitioned(messages(spark, [("007", "Bo", "hi"), ("7", "Bo", "ho")]), path)
    assert {r["chat_id"] for r in maintenance.read_messages_partitioned(spark, path).collect()} == {"007", "7"}


@pytest.mark.parametrize("zone", ["Europe/Berlin", "Asia/Kolkata"])
def test_written_times_are_wall_clock(spark, scratch_dir, in_zone, zone):
    in_zone(zone)
    df = messages(spark, [("c", "A;\"b", " x ")]).select("ts", "sender", "body")
    for write, want in ((write_csv, '2016-03-27 02:30:00;"A;""b"; x '), (write_text, '(2016-03-27 02:30:00,A;"b, x )')):
        for _ in range(2):  # the second run overwrites
            write(df, os.path.join(scratch_dir, write.__name__))
        (part,) = glob.glob(os.path.join(scratch_dir, write.__name__, "part-*"))
        assert open(part, encoding="utf-8").read() == want + "\n"


def arrivals(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_FEED_SCHEMA).coalesce(1).write.parquet(folder)
    return spark.readStream.schema(MESSAGE_FEED_SCHEMA).parquet(folder)


def feed_row(event_id, minutes):
    sent = dt.datetime(2016, 3, 27, 10, 10) + dt.timedelta(minutes=minutes)
    return {"event_id": event_id, "chat_id": "c", "sender": "Bo", "sent_at": sent, "received_at": sent, "kind": "text", "body": "x", "reply_to": None}


@pytest.mark.parametrize("block", [1, 7, 100])
def test_every_word_has_its_nearest_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(word_vectors, "WORDS_A_BLOCK", block)
    monkeypatch.setattr(word_vectors, "ROWS_AT_ONCE", 2)
    angles = {f"w{i:02}": [1.0, (i * i) / 50] for i in range(30)}
    vectors = spark.createDataFrame(list(angles.items()), "word string, vector array<double>").repartition(3)
    found = word_vectors.nearest_words(vectors, 4).collect()

    def cosine(a, b):
        (x, y), (u, v) = angles[a], angles[b]
        return round((x * u + y * v) / ((x * x + y * y) * (u * u + v * v)) ** 0.5, 9)

    want = {w: sorted((o for o in angles if o != w), key=lambda o: (-cosine(w, o), o))[:4] for w in angles}
    assert {w: [r["neighbour"] for r in sorted(found, key=lambda r: r["rank"]) if r["word"] == w] for w in angles} == want


def test_words_used_alike_are_neighbours(spark):
    """Made-up texts in which a drink or an animal always stands among the same kind of words."""
    rng = random.Random(3)
    kinds = [("tee", "saft", "milch"), ("hund", "kater", "pferd")]
    around = [("trink", "glas", "kalt", "durst"), ("fell", "stall", "bellt", "zahm")]
    rows = []
    for _ in range(900):
        kind = rng.randrange(2)
        rows.append(("c", "Bo", " ".join([rng.choice(around[kind]), rng.choice(kinds[kind]), rng.choice(around[kind])])))
    data = messages(spark, rows + [("c", "Bo", "einsam")] * 5 + [("c", "Bo", "selten")])
    found = word_vectors.word_embedding_neighbours(data, neighbours=2).collect()
    near = {}
    for row in found:
        near.setdefault(row["word"], set()).add(row["neighbour"])
    for kind in kinds:
        assert all(near[word] == set(kind) - {word} for word in kind)
    assert len(near["einsam"]) == 2 and "selten" not in near
    assert word_vectors.word_embedding_neighbours(data.limit(0)).isEmpty()


def test_meetings_equal_brute_force(spark):
    texts = ["a b a c", "b", "", "A a"]
    want = Counter()
    for text in texts:
        words = ["", *text.lower().split(), ""]
        want.update((x, y) for i, x in enumerate(words) for j, y in enumerate(words) if 0 < abs(i - j) <= 2)
    found = word_vectors.meetings(messages(spark, [("c", "Bo", text) for text in texts]), 2).collect()
    assert {(row["word"], row["other"]): row["n"] for row in found} == want


def test_text_files_give_the_same_messages_at_any_split(spark, scratch_dir):
    folder = data_dir("odd")
    lines = tables.export_lines(spark, folder).where("file_id % 7 = 0").dropDuplicates(["file_id", "line_no"])
    aliases = tables.sender_aliases(spark, folder)
    want = sorted(map(str, exports.ingest_messages(lines, aliases).drop("line_no").collect()))
    texts = os.path.join(scratch_dir, "texts")
    lines.repartition("file_id").sortWithinPartitions("file_id", "line_no").select("file_id", "line").write.partitionBy(
        "file_id"
    ).text(texts)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", default):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            read = export_texts.read_lines(spark, texts)
            ids = read.select("path").distinct().selectExpr("path", r"CAST(regexp_extract(path, 'file_id=(\\d+)', 1) AS BIGINT) AS file_id")
            files = ids.join(lines.select("file_id", "chat_id").distinct(), "file_id")
            found = exports.ingest_messages(export_texts.with_file_ids(read, files), aliases, 5000)
            assert sorted(map(str, found.drop("line_no").collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_reports_read_stored_messages_in_the_original_readings(spark, scratch_dir):
    parsed, out = os.path.join(scratch_dir, "parsed"), os.path.join(scratch_dir, "hours")
    main(["ingest", "--tables", data_dir("sf0.001"), "--out", parsed, "--merge-notices", "--noon-as-midnight"])
    main(["report", "hourly_average_report", "--tables", parsed, "--out", out, "--format", "csv"])
    (part,) = glob.glob(os.path.join(out, "*.csv"))
    hours = {line.split(";")[0] for line in open(part, encoding="utf-8")}
    read = tables.messages(spark, data_dir("sf0.001"), merge_notices=True, noon_as_midnight=True)
    assert hours == {r[0] for r in read.selectExpr("date_format(ts, 'HH')").distinct().collect()} and "12" not in hours


def test_top_words_of_a_small_table_are_exact(spark):
    rows = [("c", "Bo", " ".join(["a"] * i + ["b"] * 2 + [f"r{i}"])) for i in range(1, 20)]
    top = approx.approx_top_words(messages(spark, rows), 2).collect()
    assert [tuple(r) for r in top] == [("a", 190), ("b", 38)]


def test_merging_twice_and_after_a_stop_adds_nothing(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines, files, aliases = (f(spark, folder) for f in (tables.export_lines, tables.export_files, tables.sender_aliases))
    merge = lambda files, work: maintenance.merge_exports(spark, lines, files, aliases, os.path.join(scratch_dir, work))
    rows = lambda df: sorted(map(str, df.collect()))
    want = rows(merge(files, "once"))
    merge(files.where("file_id % 2 = 0"), "parts")
    messages = tables.messages(spark, folder).where("file_id % 3 = 0")
    maintenance.merge_messages(spark, messages, os.path.join(scratch_dir, "parts", "messages"))  # stopped before the log
    assert rows(merge(files, "parts")) == want == rows(merge(files, "parts"))


def test_distinctive_words_split_texts_once(spark, capsys):
    """The sums over all uses of words read a stored table, not the texts again."""
    found = words.distinctive_words(messages(spark, [("c", "Bo", "a a b"), ("c", "Ann", "b c")]))
    found.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert {(row["sender"], row["word"]) for row in found.collect()} == {("Bo", "a"), ("Ann", "c"), ("Ann", "b")}
