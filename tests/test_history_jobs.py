"""Jobs on the whole chat history: suites of reports, daily totals, search, membership, pseudonyms."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import unicodedata

import pytest

from chatlens.operators import activity, graph, membership, pseudonyms, search
from chatlens.plans import analytics_sql, forgetting, maintenance, report_suite, reports, reports_sql, tables
from chatlens.sources import exports
from table_checks import assert_same, data_dir, duck

ALIASES = "alias string, canonical string"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.distinctive_words_by_sender, analytics_sql.DISTINCTIVE_WORDS_BY_SENDER_SQL),
        (reports.group_membership_periods, analytics_sql.GROUP_MEMBERSHIP_PERIODS_SQL),
        (reports.conversation_search, analytics_sql.CONVERSATION_SEARCH_SQL),
        (maintenance.daily_activity_job, analytics_sql.DAILY_ACTIVITY_SQL),
        (report_suite.report_suite, reports_sql.REPORT_SUITE_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def _lines(spark, *lines):
    """One export file of the given lines; all chat texts here are made up for the test."""
    return spark.createDataFrame(
        [(1, "c", number, line) for number, line in enumerate(lines, 1)], exports.EXPORT_LINES_SCHEMA
    )


def test_members_come_and_go(spark):
    lines = _lines(
        spark,
        "01.01.20, 10:00:00: Ann hat die Gruppe verlassen",
        "01.01.20, 11:00:00: Bo hat An hat Na hinzugefügt",
        "01.01.20, 12:00:00: Annie ist beigetreten",
        "01.01.20, 12:00:00: Ann hat die Gruppe verlassen",
        "01.01.20, 13:00:00: Bo hat Ann hinzugefügt",
        "01.01.20, 14:00:00: Ann ist beigetreten",
        "01.01.20, 15:00:00: Bo hat das Bild geändert",
    )
    aliases = spark.createDataFrame([("Annie", "Ann")], ALIASES)
    events = membership.membership_events(exports.parsed_records(lines.union(lines.selectExpr("2", "chat_id", "line_no", "line"))), aliases)
    at = lambda hour: dt.datetime(2020, 1, 1, hour)
    assert {tuple(row) for row in membership.membership_periods(events).collect()} == {
        ("c", "Ann", None, at(10)),
        ("c", "An hat Na", at(11), None),
        ("c", "Ann", at(12), at(12)),
        ("c", "Ann", at(13), None),
    }


def test_names_are_replaced_where_they_stand_alone(spark):
    lines = _lines(
        spark,
        "01.01.20, 10:00:00: Ann: Ann Lee, Anna und Ann: +49 1 ist Bo (ann) Anń",
        "01.01.20, 10:00:01: +49 1: <‎Bild weggelassen>",
    )
    aliases = spark.createDataFrame([("+49 1", "Bobby"), ("Bobby", "Bo"), ("Ann Lee", "Lee"), ("", "Nobody")], ALIASES)
    new = lambda name: "P" + hashlib.sha256(f"s{name}".encode()).hexdigest()[:16]
    want = [
        (new("Ann"), f"{new('Lee')}, Anna und {new('Ann')}: {new('Bo')} ist {new('Bo')} (ann) Anń", "TEXT"),
        (new("Bo"), "<‎Bild weggelassen>", "IMAGE"),
    ]
    shared = pseudonyms.pseudonymise(exports.raw_messages(lines), aliases, "s")
    assert [tuple(row) for row in shared.orderBy("line_no").select("sender", "body", "msg_type").collect()] == want


def _letter(text, at):
    return 0 <= at < len(text) and unicodedata.category(text[at])[0] in "LMN"


def _replaced(text, names):
    """Brute force: at each place try every name, the longest first."""
    out, at = "", 0
    while at < len(text):
        for name in sorted(names, key=len, reverse=True):
            if text.startswith(name, at) and not _letter(text, at - 1) and not _letter(text, at + len(name)):
                out, at = out + (names[name] or name), at + len(name)
                break
        else:
            out, at = out + text[at], at + 1
    return out


def test_every_name_is_found_in_any_text(spark):
    """Made-up names and texts of a few letters, marks, numbers, signs and an astral character."""
    rng = random.Random(5)
    word = lambda longest: "".join(rng.choices("ab1\u0301 +-\U0001f338", k=rng.randint(1, longest)))
    names = {word(9): rng.choice([None, f"<{n}>"]) for n in range(300)} | {"a b a b a b": "<long>", " ": "<space>"}
    texts = [word(60) for _ in range(400)] + ["", None, "a b a b a b " * 3000]
    rows = spark.createDataFrame([(1, n, text) for n, text in enumerate(texts)], "file_id long, line_no long, t string")
    found = pseudonyms.with_names_replaced(rows.union(rows), "t", spark.createDataFrame(list(names.items()), "name string, new string"))
    want = [text and _replaced(text, names) for text in texts]
    assert [row["t"] for row in found.orderBy("line_no").collect()] == [text for text in want for _ in range(2)]


def test_only_texts_that_may_hold_a_name_reach_python(spark, capsys):
    """Made-up texts; the search for possible names is left to Spark."""
    rows = spark.createDataFrame([(1, 1, "Ann ist da"), (1, 2, "Anna auch")], "file_id long, line_no long, t string")
    found = pseudonyms.with_names_replaced(rows, "t", spark.createDataFrame([("Ann", "P1")], "name string, new string"))
    assert [row["t"] for row in found.orderBy("line_no").collect()] == ["P1 ist da", "Anna auch"]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_chains_of_aliases_are_followed_once(spark, monkeypatch):
    """A made-up message by somebody with two aliases."""
    calls = []
    monkeypatch.setattr(pseudonyms, "alias_closure", lambda aliases: calls.append(1) or graph.alias_closure(aliases))
    raw = exports.raw_messages(_lines(spark, "01.01.20, 10:00:00: A: B und C"))
    row = pseudonyms.pseudonymise(raw, spark.createDataFrame([("A", "B"), ("B", "C")], ALIASES), "s").first()
    assert row["body"] == f"{row['sender']} und {row['sender']}" and len(calls) == 1


def test_a_forgotten_person_leaves_every_table(spark, folder, scratch_dir):
    aliases = tables.sender_aliases(spark, folder)
    store = os.path.join(scratch_dir, "store")
    forgetting.write_store(spark, folder, store)
    read = lambda name: sorted(map(tuple, spark.read.parquet(os.path.join(store, name)).collect()), key=repr)
    messages, rejects = read("messages"), read("rejects")
    person = forgetting.most_active_sender(tables.messages(spark, folder))
    resolved = {row["alias"]: row["resolved"] for row in graph.alias_closure(aliases).collect()}
    known = {row[0] for row in tables.raw_messages(spark, folder).select("sender").distinct().collect()}
    known |= {name for row in aliases.collect() for name in row}
    stands_for = lambda name: resolved.get(name, name)
    names = {name: "[removed]" if stands_for(name) == stands_for(person) else None for name in known if name}
    left = [
        (*row[:5], _replaced(row[5], names) if row[6] == "TEXT" else row[5], row[6]) for row in messages if not names.get(row[4])
    ]
    assert len(left) < len(messages)
    for _ in range(2):  # a second request changes nothing
        forgetting.forget_person(spark, store, aliases, person)
        assert read("messages") == sorted(left, key=repr)
        assert read("rejects") == [row for row in rejects if _replaced(row[3], names) == row[3]]
        totals = activity.daily_activity(spark.read.parquet(os.path.join(store, "messages")))
        assert read("daily_activity") == sorted(map(tuple, totals.collect()), key=repr)


def test_forgetting_somebody_unknown_changes_nothing(spark, scratch_dir):
    """A made-up chat whose rejected notice names somebody with a longer name."""
    folder, store = os.path.join(scratch_dir, "chats"), os.path.join(scratch_dir, "store")
    lines = ["01.01.20, 10:00:00: Ann Lee ist beigetreten", "01.01.20, 10:00:01: Ann Lee: Ann ist da", "01.01.20, 10:00:02: Ann: ja"]
    _lines(spark, *lines).write.parquet(tables.table_path(folder, "export_lines"))
    aliases = spark.createDataFrame([], ALIASES)
    aliases.write.parquet(tables.table_path(folder, "sender_aliases"))
    forgetting.write_store(spark, folder, store)
    bodies = lambda: [row["body"] for row in spark.read.parquet(os.path.join(store, "messages")).orderBy("line_no").collect()]
    for person in ("Zoe", None):
        forgetting.forget_person(spark, store, aliases, person)
        assert bodies() == ["Ann ist da", "ja"]
    forgetting.forget_person(spark, store, aliases, "Ann")
    assert bodies() == ["[removed] ist da"]
    assert spark.read.parquet(os.path.join(store, "rejects")).count() == 1


def test_pseudonymised_copy_holds_every_message(spark, folder):
    place = ["file_id", "line_no", "chat_id", "ts", "msg_type"]
    shared, messages = reports.pseudonymised_messages(spark, folder), tables.messages(spark, folder)
    assert shared.columns == exports.MESSAGE_COLUMNS
    assert shared.count() == messages.count() and shared.select(place).exceptAll(messages.select(place)).isEmpty()
    assert shared.where("not sender rlike '^P[0-9a-f]{16}$'").isEmpty()


def test_daily_totals_do_not_depend_on_batches(spark, folder, scratch_dir):
    lines, aliases = tables.export_lines(spark, folder), tables.sender_aliases(spark, folder)
    work = os.path.join(scratch_dir, "work")
    maintenance.keep_daily_activity(spark, lines.where("file_id % 3 = 1"), aliases, work)
    stopped = tables.messages(spark, folder).where("file_id % 3 = 2")
    maintenance.merge_messages(spark, stopped, os.path.join(work, "messages"))  # stopped before the totals
    for _ in range(2):
        totals = maintenance.keep_daily_activity(spark, lines, aliases, work)
        assert_same(totals, duck(folder), analytics_sql.DAILY_ACTIVITY_SQL)


def test_a_stored_index_answers_further_searches(spark, folder, scratch_dir):
    index = os.path.join(scratch_dir, "index")
    search.write_word_index(reports.dedupe_overlapping_exports(spark, folder), index)
    assert search.search_conversations(spark, index, "no-such-word-anywhere xyzzyx").where("array_contains(matched, 'xyzzyx')").isEmpty()
    assert search.search_conversations(spark, index, "").isEmpty()
    first = search.search_conversations(spark, index, "DER die", 3).collect()
    assert [row["rank"] for row in first] == [1, 2, 3] and set(first[0]["matched"]) <= {"der", "die"}


def test_only_readings_that_differ_are_listed(spark, scratch_dir):
    aliases = spark.createDataFrame([], ALIASES)
    plain = ["01.06.20, 10:00:00: Ann: der Tag", "02.06.20, 11:00:00: Bo: die Nacht"]
    for name, extra in (("same", []), ("noon", ["03.06.20, 12:30:00: Ann: quer"])):
        folder = os.path.join(scratch_dir, name)
        _lines(spark, *plain, *extra).write.parquet(tables.table_path(folder, "export_lines"))
        aliases.write.parquet(tables.table_path(folder, "sender_aliases"))
    compare = lambda name: report_suite.compare_original_readings(spark, os.path.join(scratch_dir, name))
    assert compare("same").isEmpty()
    found = {(row["report"], row["label"], row["status"]) for row in compare("noon").collect()}
    assert {("hourly_average_report", "00", "old_only"), ("hourly_average_report", "12", "new_only")} <= found
    assert {report for report, _, _ in found} == {"hourly_average_report", "avg_gap_minutes_report"}
