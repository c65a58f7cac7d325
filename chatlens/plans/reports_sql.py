"""Reference SQL (DuckDB dialect) for the jobs in ``chatlens.plans.reports``.

Each constant is one statement over the raw tables registered as views under
their own names (export_lines, export_files, sender_aliases). It restates
what the job returns in the most direct way (summed gaps instead of the
telescoped span, a self-join instead of ``lag`` for the trend) so that the
tests comparing the two also check the rewrites.
"""

from __future__ import annotations

from chatlens.sources.exports_sql import MESSAGES_CTE


def _sig4(n: str, d: str) -> str:
    """4 significant digits, half up on the exact ratio of two integers."""
    k = f"(3 - floor(log10(greatest({n}, 1)::DOUBLE / ({d}))))"
    up = f"pow(10, greatest({k}, 0))::HUGEINT"
    dn = f"pow(10, greatest(-{k}, 0))::HUGEINT"
    return (
        f"(CASE WHEN ({n}) = 0 THEN 0.0 ELSE "
        f"((((2 * ({n})::HUGEINT * {up} + ({d})::HUGEINT * {dn}) // (2 * ({d})::HUGEINT * {dn})) * {dn})::DOUBLE"
        f" / ({up})::DOUBLE) END)"
    )


def _de_number(num: str, den: str) -> str:
    """num / den with 4 decimals half-even, decimal comma, '.' thousands, no trailing zeros."""
    a = f"abs(({num})::HUGEINT * 10000)"
    q = f"({a} // ({den}))"
    r = f"({a} % ({den}))"
    units = f"({q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    int_part = f"replace(format('{{:,}}', ({units} // 10000)::BIGINT), ',', '.')"
    frac = f"rtrim(lpad(({units} % 10000)::VARCHAR, 4, '0'), '0')"
    sign = f"CASE WHEN ({num}) < 0 AND {units} > 0 THEN '-' ELSE '' END"
    return f"({sign} || {int_part} || CASE WHEN {frac} = '' THEN '' ELSE ',' || {frac} END)"


_PATTERN = "der|die|qu.*"

SENDER_MESSAGE_COUNTS_REPORT_SQL = MESSAGES_CTE + """
SELECT sender, count(*)::BIGINT AS n_messages FROM messages GROUP BY sender
"""

SENDER_TYPE_COUNTS_REPORT_SQL = MESSAGES_CTE + """
SELECT sender, msg_type, count(*)::BIGINT AS n_messages FROM messages GROUP BY sender, msg_type
"""

MONTHLY_MESSAGE_COUNTS_SQL = MESSAGES_CTE + """
SELECT sender, date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS n_messages
FROM messages GROUP BY 1, 2
"""

MONTHLY_TREND_REPORT_SQL = MESSAGES_CTE + f"""
, counts AS (
    SELECT sender, date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS n
    FROM messages GROUP BY 1, 2
)
SELECT cur.sender, strftime(cur.month, '%m%y') AS month_label, cur.n AS n_messages,
       CASE WHEN prev.n IS NULL THEN '0' ELSE {_de_number('cur.n - prev.n', 'prev.n')} END AS growth
FROM counts cur
LEFT JOIN counts prev ON prev.sender = cur.sender AND prev.month = cur.month - INTERVAL 1 MONTH
ORDER BY cur.sender, cur.month
"""

WORD_FREQUENCY_REPORT_SQL = MESSAGES_CTE + """
SELECT word, count(*)::BIGINT AS n_uses FROM words GROUP BY word
"""

WORD_BY_SENDER_REPORT_SQL = MESSAGES_CTE + f"""
SELECT word, sender, count(*)::BIGINT AS n_uses FROM words
WHERE regexp_full_match(word, '{_PATTERN}') GROUP BY word, sender
"""

WORD_BY_SENDER_DAY_REPORT_SQL = MESSAGES_CTE + f"""
SELECT word, sender, ts::DATE AS day, count(*)::BIGINT AS n_uses FROM words
WHERE regexp_full_match(word, '{_PATTERN}') GROUP BY word, sender, ts::DATE
"""

FIRST_WORD_USE_REPORT_SQL = MESSAGES_CTE + f"""
SELECT word, sender, ts FROM words WHERE regexp_full_match(word, '{_PATTERN}')
ORDER BY ts, file_id, line_no, pos LIMIT 1
"""

AVG_WORDS_PER_MESSAGE_REPORT_SQL = MESSAGES_CTE + f"""
, per_message AS (
    SELECT m.sender, m.file_id, m.line_no,
           len(regexp_extract_all(m.body, '[^ \\t\\n\\r\\f.,:;\\-!?"''()' || chr(8220) || chr(8221) || ']+')) AS n_words
    FROM messages m WHERE msg_type = 'TEXT'
), agg AS (SELECT sender, sum(n_words) AS w, count(*) AS n FROM per_message GROUP BY sender)
SELECT sender, {_sig4('w', 'n')} AS avg_words FROM agg
"""

AVG_GAP_MINUTES_REPORT_SQL = MESSAGES_CTE + f"""
, ordered AS (
    SELECT sender, ts, lag(ts) OVER (PARTITION BY sender ORDER BY ts, file_id, line_no) AS prev_ts
    FROM messages
), agg AS (
    SELECT sender, sum(epoch(ts) - epoch(prev_ts))::BIGINT AS secs, count(*) AS n_gaps
    FROM ordered WHERE prev_ts IS NOT NULL GROUP BY sender
)
SELECT sender, {_sig4('secs', 'n_gaps * 60')} AS avg_gap_minutes FROM agg
"""

BUSIEST_DAYS_REPORT_SQL = MESSAGES_CTE + """
SELECT strftime(ts::DATE, '%d%m%Y') AS day_label, count(*)::BIGINT AS n_messages
FROM messages GROUP BY ts::DATE ORDER BY n_messages DESC, ts::DATE
"""

HOURLY_AVERAGE_REPORT_SQL = MESSAGES_CTE + f"""
, agg AS (SELECT hour(ts) AS h, count(*) AS n FROM messages GROUP BY 1)
SELECT lpad(h::VARCHAR, 2, '0') AS hour, {_sig4('n', '1826')} AS avg_messages FROM agg
"""

WEEKDAY_AVERAGE_REPORT_SQL = MESSAGES_CTE + f"""
, per_day AS (SELECT ts::DATE AS day, count(*) AS n FROM messages GROUP BY 1),
agg AS (SELECT dayofweek(day) + 1 AS wd, sum(n) AS n, count(*) AS days FROM per_day GROUP BY 1)
SELECT wd::VARCHAR AS weekday, {_sig4('n', 'days')} AS avg_messages FROM agg
"""

DAILY_AVERAGE_BY_SENDER_REPORT_SQL = MESSAGES_CTE + f"""
, agg AS (SELECT sender, count(*) AS n FROM messages GROUP BY 1)
SELECT sender, {_sig4('n', '1826')} AS avg_messages FROM agg
"""

MESSAGE_GAPS_SQL = MESSAGES_CTE + """
, ordered AS (
    SELECT file_id, line_no, sender, ts,
           lag(ts) OVER (PARTITION BY sender ORDER BY ts, file_id, line_no) AS prev_ts
    FROM messages
)
SELECT file_id, line_no, sender, ts, (epoch(ts) - epoch(prev_ts))::BIGINT AS gap_seconds
FROM ordered WHERE prev_ts IS NOT NULL
"""

MESSAGES_BY_SENDER_NAME_SQL = MESSAGES_CTE + """
SELECT file_id, line_no, chat_id, ts, sender, body, msg_type FROM messages
WHERE contains(sender, 'Ma')
"""

WORD_OCCURRENCES_SQL = MESSAGES_CTE + """
SELECT file_id, line_no, pos, word, sender, chat_id, ts FROM words
"""

MESSAGE_WORD_COUNTS_SQL = MESSAGES_CTE + """
SELECT file_id, line_no, chat_id, sender,
       len(regexp_extract_all(body, '[^ \\t\\n\\r\\f.,:;\\-!?"''()' || chr(8220) || chr(8221) || ']+'))::BIGINT AS n_words
FROM messages WHERE msg_type = 'TEXT'
"""


def _suite_rows(report: str, sql: str, word: str, sender: str, label: str, value: str, growth: str = "NULL") -> str:
    return (
        f"SELECT '{report}' AS report, {word}::VARCHAR AS word, {sender}::VARCHAR AS sender, {label}::VARCHAR AS label, "
        f"{value}::DOUBLE AS value, {growth}::VARCHAR AS growth FROM ({sql})"
    )


REPORT_SUITE_SQL = " UNION ALL ".join(
    [
        _suite_rows("sender_message_counts_report", SENDER_MESSAGE_COUNTS_REPORT_SQL, "NULL", "sender", "NULL", "n_messages"),
        _suite_rows("sender_type_counts_report", SENDER_TYPE_COUNTS_REPORT_SQL, "NULL", "sender", "msg_type", "n_messages"),
        _suite_rows("monthly_trend_report", MONTHLY_TREND_REPORT_SQL, "NULL", "sender", "month_label", "n_messages", "growth"),
        _suite_rows("word_frequency_report", WORD_FREQUENCY_REPORT_SQL, "word", "NULL", "NULL", "n_uses"),
        _suite_rows("word_by_sender_report", WORD_BY_SENDER_REPORT_SQL, "word", "sender", "NULL", "n_uses"),
        _suite_rows("word_by_sender_day_report", WORD_BY_SENDER_DAY_REPORT_SQL, "word", "sender", "day", "n_uses"),
        _suite_rows("first_word_use_report", FIRST_WORD_USE_REPORT_SQL, "word", "sender", "ts", "NULL"),
        _suite_rows("avg_words_per_message_report", AVG_WORDS_PER_MESSAGE_REPORT_SQL, "NULL", "sender", "NULL", "avg_words"),
        _suite_rows("avg_gap_minutes_report", AVG_GAP_MINUTES_REPORT_SQL, "NULL", "sender", "NULL", "avg_gap_minutes"),
        _suite_rows("busiest_days_report", BUSIEST_DAYS_REPORT_SQL, "NULL", "NULL", "day_label", "n_messages"),
        _suite_rows("hourly_average_report", HOURLY_AVERAGE_REPORT_SQL, "NULL", "NULL", "hour", "avg_messages"),
        _suite_rows("weekday_average_report", WEEKDAY_AVERAGE_REPORT_SQL, "NULL", "NULL", "weekday", "avg_messages"),
        _suite_rows("daily_average_by_sender_report", DAILY_AVERAGE_BY_SENDER_REPORT_SQL, "NULL", "sender", "NULL", "avg_messages"),
    ]
)
