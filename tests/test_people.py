"""Who is in a group when, which names are alike, what exports differ in: compared with plain Python on small input.

All names and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from chatlens.operators.clocks import clock_shifts, on_one_clock
from chatlens.operators.conversation import dedupe_overlapping_exports
from chatlens.operators.edits import export_edits
from chatlens.operators.intervals import join_overlapping
from chatlens.operators.membership import group_size_at_message
from chatlens.plans import sketches
from chatlens.sinks.chat_exports import chat_records, write_chat_exports
from chatlens.sources import export_texts, exports, json_exports
from chatlens.sources.exports import EXPORT_FILES_SCHEMA, MESSAGES_SCHEMA

STAYS = "chat_id string, member string, joined_at timestamp_ntz, left_at timestamp_ntz"


def at(hour):
    return dt.datetime(2019, 1, 1) + dt.timedelta(hours=hour)


def message_table(spark, rows):
    """Messages (file_id, chat_id, hour, sender, body), numbered as lines."""
    full = [(file_id, i, chat, at(hour), sender, body, "TEXT") for i, (file_id, chat, hour, sender, body) in enumerate(rows)]
    return spark.createDataFrame(full, MESSAGES_SCHEMA)


def random_stays(people, latest):
    """Stays of hours to years, some open, some of one person overlapping."""
    stays = []
    for _ in range(people * 3):
        begin, end = sorted(random.randrange(latest) for _ in range(2))
        stays.append(("ab"[random.random() < 0.2], f"m{random.randrange(people)}", random.choice([None, begin, begin]), random.choice([None, end, end, end])))
    return stays


def holds(stay, begin, end):
    return (stay[2] is None or stay[2] <= end) and (stay[3] is None or stay[3] >= begin)


def test_each_overlap_once(spark):
    random.seed(1)
    spans = [(i, random.choice("ab"), b := random.randrange(40_000), b + random.choice([0, 1, 5, 9000])) for i in range(80)]
    stays = random_stays(20, 45_000)
    found = join_overlapping(
        spark.createDataFrame([(i, chat, at(b), at(e)) for i, chat, b, e in spans], "i int, chat_id string, b timestamp_ntz, e timestamp_ntz"),
        spark.createDataFrame([(c, f"{k} {m}", j and at(j), l and at(l)) for k, (c, m, j, l) in enumerate(stays)], STAYS),
        "chat_id",
        ("b", "e"),
        ("joined_at", "left_at"),
    )
    # hour 0 stands for an open side here, which comes to the same
    stays = [(c, m, j or None, l or None) for c, m, j, l in stays]
    want = sorted((i, f"{k} {s[1]}") for i, chat, b, e in spans for k, s in enumerate(stays) if s[0] == chat and holds(s, b, e))
    assert sorted((row["i"], row["member"]) for row in found.collect()) == want


def test_group_size_counts_people_once(spark):
    random.seed(4)
    stays = [(c, m, j or None, l or None) for c, m, j, l in random_stays(6, 60)]
    sent = [(1, random.choice("abc"), random.randrange(60), f"m{random.randrange(9)}", "") for _ in range(150)]
    table = spark.createDataFrame([(c, m, j and at(j), l and at(l)) for c, m, j, l in stays], STAYS)
    found = {row["line_no"]: row["n_members"] for row in group_size_at_message(message_table(spark, sent), table).collect()}
    for i, (_, chat, hour, sender, _) in enumerate(sent):
        assert found[i] == len({s[1] for s in stays if s[0] == chat and holds(s, hour, hour)} | {sender})


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edits_lead_from_one_export_to_the_next(spark):
    kept = [(hour, "Ann", f"text {hour}") for hour in range(10)]
    old = kept + [(3, "Bo", "gone"), (5, "Bo", "twice"), (5, "Bo", "twice"), (0, "Bo", "at the edge")]
    new = kept[2:] + [(5, "Bo", "twice"), (6, "Bo", "new"), (12, "Bo", "later")]
    rows = [(2, "c", *m) for m in old] + [(1, "c", *m) for m in new] + [(3, "d", *m) for m in old]
    files = spark.createDataFrame([(1, "c", "x", None, None), (2, "c", "x", at(0), None), (3, "d", "x", at(0), None), (4, "c", "x", at(1), None)], EXPORT_FILES_SCHEMA)
    found = export_edits(message_table(spark, rows), files).select("old_file_id", "new_file_id", "ts", "body", "change", "n_copies")
    assert set(map(tuple, found.collect())) == {
        (2, 1, at(3), "gone", "removed", 1),
        (2, 1, at(5), "twice", "removed", 1),
        (2, 1, at(6), "new", "added", 1),
    }


def test_sketches_take_in_files_one_by_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sketches")
    rows = [(i % 3, "ab"[i % 2], 24 * (i % 60), f"p{i % 400}" if i else "", "") for i in range(3000)]
    table = message_table(spark, rows)
    for file_id in (0, 1, 1, 2, 0):
        sketches.add_senders(spark, table.where(f"file_id = {file_id}"), path)
    stored = sketches.read_sketches(spark, path)
    assert stored.count() == 5  # chats and months; one chat has nothing in March
    for where, people in (("true", {r[3] for r in rows}), ("chat_id = 'a' and month = '2019-02-01'", {r[3] for r in rows if r[1] == "a" and 31 <= r[2] // 24 < 59})):
        estimate = sketches.estimated_senders(stored.where(where)).first()[0]
        assert abs(estimate - len(people)) <= 0.05 * len(people)


def test_json_lines_of_any_version(spark, scratch_dir):
    place = {"file_id": 1, "line_no": 2, "chat_id": "007"}
    lines = [
        json.dumps(place | {"version": 0, "ts": "2020-01-02 03:04:05", "sender": "Ann", "body": "a\nb", "msg_type": "TEXT"}),
        json.dumps(place | {"version": 9, "date": "2020-01-02 03:04:05", "from": {"name": "Ann", "id": 5}, "text": ["a", "", "b"], "type": "TEXT", "mood": {"x": [1]}}),
        json.dumps(place | {"version": 1, "date": "2020-31-12 03:04:05", "from": "Ann", "text": "", "type": "TEXT"}),
        '{"version": 1',
        "[1, 2]",
        "",
    ]
    source = os.path.join(scratch_dir, "lines")
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(source)
    for _ in range(2):
        json_exports.write_json_ingest(json_exports.read_json_lines(spark, source), scratch_dir)
    stored = spark.read.schema(json_exports.JSON_MESSAGES_SCHEMA).parquet(os.path.join(scratch_dir, "messages"))
    common = (1, 2, "007", dt.datetime(2020, 1, 2, 3, 4, 5), "Ann")
    assert set(map(tuple, stored.collect())) == {
        (*common, "a\nb", "TEXT", None),
        (*common, "a\n\nb", "TEXT", '{"from":{"id":5,"name":"Ann"},"mood":{"x":[1]}}'),
    }
    refused = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert {(row["value"], row["reason"]) for row in refused.collect()} == {(lines[2], "no_message"), (lines[3], "not_json"), (lines[4], "no_message")}


def test_written_exports_give_the_same_messages(spark, scratch_dir):
    random.seed(6)
    draw = lambda: (1, random.choice(["x/y", "007"]), random.randrange(90), random.choice(["Ann", "Bo B"]), random.choice(["", "a: b", "two\nlines\n", " x "]))
    history = dedupe_overlapping_exports(message_table(spark, [draw() for _ in range(400)]))
    path = os.path.join(scratch_dir, "exports")
    for _ in range(2):
        write_chat_exports(chat_records(history), path)
    lines = export_texts.read_lines(spark, path)
    files = lines.select("path").distinct().selectExpr("path", "xxhash64(path) AS file_id", "if(path LIKE '%007%', '007', 'x/y') AS chat_id")
    read = exports.ingest_messages(
        export_texts.with_file_ids(lines, files), spark.createDataFrame([], "alias string, canonical string"), export_texts.BLOCK_NUMBERS
    )
    columns = ["chat_id", "ts", "sender", "body", "msg_type"]
    assert read.count() == history.count()
    assert read.select(columns).exceptAll(history.select(columns)).isEmpty()


def test_clocks_are_set_by_common_messages(spark):
    said = [(hour, "Ann", f"text {hour}") for hour in range(30)] + [(hour, "Bo", "ok") for hour in range(0, 90, 3)]
    rows = [(file_id, "c", hour + ahead, sender, body) for file_id, ahead in ((5, 0), (3, -2), (4, 26)) for hour, sender, body in said]
    rows += [(9, "c", 1000, "Cy", "alone")]
    files = spark.createDataFrame([(5, "c", "x", at(0), None), (3, "c", "x", at(1), None), (4, "c", "x", None, None), (9, "c", "x", None, None)], EXPORT_FILES_SCHEMA)
    messages = message_table(spark, rows)
    shifts = clock_shifts(messages, files)
    found = {row["file_id"]: (row["shift_seconds"], row["n_matches"] > 0) for row in shifts.collect()}
    # 28 hours lie between the last two clocks, more than any two time zones do: "ok" alone matches, at 24 hours
    assert found == {5: (0, False), 3: (-7200, True), 4: (-7200 + 25 * 3600, True), 9: (-7200 + 25 * 3600, False)}
    merged = dedupe_overlapping_exports(on_one_clock(messages.where("file_id in (3, 5)"), shifts))
    assert merged.count() == len(said)


def test_history_shuffles_texts_once_and_unsorted(spark, capsys):
    dedupe_overlapping_exports(message_table(spark, [])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "Sort" not in plan
