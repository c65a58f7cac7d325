"""Edge cases of record assembly and parsing, on small inputs made up for the tests."""

from __future__ import annotations

from chatlens.sources import exports

LRM = "\u200e"
BOM = "\ufeff"


def lines_df(spark, files):
    rows = []
    for file_id, lines in files.items():
        rows += [(file_id, f"chat-{file_id}", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, exports.EXPORT_LINES_SCHEMA)


def parsed(spark, files, block_lines=2):
    return exports.parse_records(exports.assemble_records(lines_df(spark, files), block_lines))


def by_line(df):
    return {r.line_no: r for r in df.collect()}


def test_crlf_bom_and_blank_leading_lines(spark):
    files = {
        1: [BOM + "\r", "\r", "01.12.16, 10:00:00: Ada: eins\r", "zwei\r", "\r"],
        2: ["", "01.12.2016, 10:00:00: Ada: eins", "zwei", ""],
    }
    recs = by_line(parsed(spark, {1: files[1]}))
    assert set(recs) == {3}  # leading blank lines give no row
    assert recs[3].record == "01.12.16, 10:00:00: Ada: eins\nzwei\n"
    other = by_line(parsed(spark, {2: files[2]}))
    assert other[2].body == "eins\nzwei\n"
    assert str(other[2].ts) == "2016-12-01 10:00:00"


def test_reject_reasons(spark):
    files = {
        1: [
            "Verlauf exportiert",
            "",
            "01.12.16, 10:00:00: Ada: gut",
            "01.12.16, 10:01:00: Bo ist beigetreten",
            "31.02.16, 10:00:00: Ada: kein Tag",
            "01.13.16, 10:00:00: Ada: kein Monat",
            "01.12.16, 24:00:00: Ada: keine Stunde",
            "01.12.16, 10:00:60: Ada: keine Sekunde",
            "31.02.16, 10:00:00: Systemnachricht ohne Absender",
            "01.12.16, 12:30:00: Ada: mittags",
            "todo: a: b",
        ]
    }
    recs = by_line(parsed(spark, files, block_lines=3))
    reasons = {n: r.reason for n, r in recs.items()}
    assert reasons == {
        0: "no_header",
        3: None,
        4: "system_notice",
        5: "bad_timestamp",
        6: "bad_timestamp",
        7: "bad_timestamp",
        8: "bad_timestamp",
        9: "bad_timestamp",
        10: None,
    }
    assert recs[0].record == "Verlauf exportiert\n"
    assert str(recs[10].ts) == "2016-12-01 12:30:00"  # 24-hour clock
    assert recs[10].body == "mittags\ntodo: a: b"  # a line that only looks like a header


def test_sender_stops_at_first_separator(spark):
    recs = by_line(parsed(spark, {1: ["01.12.16, 10:00:00: Ada: Plan: Kaffee", "noch: mehr"]}))
    assert recs[1].sender == "Ada"
    assert recs[1].body == "Plan: Kaffee\nnoch: mehr"


def test_header_line_without_separator_is_a_notice(spark):
    # The only ': ' is on a later line, so the header line names no sender.
    recs = by_line(parsed(spark, {1: ["01.12.16, 10:00:00: Ada hat gewechselt", "x: y"]}))
    assert recs[1].reason == "system_notice"


def test_media_types_need_the_mark(spark):
    files = {
        1: [
            f"01.12.16, 10:00:00: Ada: <{LRM}Bild weggelassen>",
            f"01.12.16, 10:00:01: Ada: <{LRM}Audio weggelassen>",
            f"01.12.16, 10:00:02: Ada: <{LRM}Video weggelassen>",
            "01.12.16, 10:00:03: Ada: <Bild weggelassen>",
            f"01.12.16, 10:00:04: Ada: <{LRM}Bild weggelassen> ",
        ]
    }
    aliases = spark.createDataFrame([], exports.SENDER_ALIASES_SCHEMA)
    msgs = exports.ingest_messages(lines_df(spark, files), aliases, block_lines=2)
    assert [r.msg_type for r in msgs.orderBy("line_no").collect()] == ["IMAGE", "VOICE", "VIDEO", "TEXT", "TEXT"]


def test_long_body_across_many_blocks(spark):
    body = [f"Zeile {i}" for i in range(900)]
    files = {1: ["01.12.16, 10:00:00: Ada: Anfang"] + body + ["01.12.16, 11:00:00: Bo: Ende"]}
    for block_lines in (1, 7, 1000):
        recs = by_line(parsed(spark, files, block_lines))
        assert set(recs) == {1, 902}
        assert recs[1].body == "Anfang\n" + "\n".join(body)


def test_aliases_one_step_and_exact(spark):
    files = {1: ["01.12.16, 10:00:00: a: x", "01.12.16, 10:00:01: b: x", "01.12.16, 10:00:02: A: x"]}
    aliases = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c")], exports.SENDER_ALIASES_SCHEMA)
    msgs = exports.ingest_messages(lines_df(spark, files), aliases, block_lines=2)
    assert [r.sender for r in msgs.orderBy("line_no").collect()] == ["b", "c", "A"]


def test_empty_input(spark):
    empty = spark.createDataFrame([], exports.EXPORT_LINES_SCHEMA)
    assert exports.assemble_records(empty).count() == 0


def test_merge_notices_joins_notice_to_previous_record(spark):
    image = "<" + LRM + "Bild weggelassen>"
    files = {
        1: [
            "01.12.16, 10:00:00: Ada: " + image,
            "01.12.16, 10:01:00: Bo ist beigetreten",
            "01.12.16, 10:02:00: Bo: hallo",
        ]
    }
    lines = lines_df(spark, files)
    default = by_line(exports.parse_records(exports.assemble_records(lines, 2)))
    assert default[2].reason == "system_notice"
    assert default[1].body == image
    merged_df = exports.parse_records(exports.assemble_records(lines, 2, merge_notices=True))
    merged = by_line(merged_df)
    assert set(merged) == {1, 3}
    assert merged[1].body == image + "\n01.12.16, 10:01:00: Bo ist beigetreten"
    assert merged[1].reason is None
    # The notice turns the image into a text message, as in the original reader.
    types = {r.line_no: r.msg_type for r in exports.classify_messages(exports.extract_messages(merged_df)).collect()}
    assert types == {1: "TEXT", 3: "TEXT"}


def test_noon_as_midnight_moves_only_hour_twelve(spark):
    files = {
        1: [
            "01.12.16, 12:30:00: Ada: mittags",
            "01.12.16, 13:05:00: Ada: nachmittags",
            "01.12.16, 00:10:00: Ada: nachts",
        ]
    }
    lines = lines_df(spark, files)
    plain = by_line(exports.parse_records(exports.assemble_records(lines)))
    flagged = by_line(exports.parse_records(exports.assemble_records(lines), noon_as_midnight=True))
    assert str(plain[1].ts) == "2016-12-01 12:30:00"
    assert str(flagged[1].ts) == "2016-12-01 00:30:00"
    assert str(flagged[2].ts) == "2016-12-01 13:05:00"
    assert str(flagged[3].ts) == "2016-12-01 00:10:00"


def test_each_record_is_searched_once(spark, capsys):
    records = spark.createDataFrame([(1, 1, "c", "01.12.16, 10:00:00: Ada: eins: zwei", 1)], "file_id long, line_no long, chat_id string, record string, n_lines long")
    messages = exports.extract_messages(exports.parse_records(records))
    messages.explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 1
    assert [(r.sender, r.body) for r in messages.collect()] == [("Ada", "eins: zwei")]
