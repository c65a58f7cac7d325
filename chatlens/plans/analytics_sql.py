"""Reference SQL (DuckDB dialect) for the further reports in ``chatlens.plans.reports``.

Written as directly as SQL allows (window functions over whole chats,
recursive walks for chains and components), over the raw tables registered
as views under their own names.
"""

from __future__ import annotations

from chatlens.plans.reports_sql import _sig4
from chatlens.sources.exports_sql import MESSAGES_CTE

_WORD_RE = "'[^ \\t\\n\\r\\f.,:;\\-!?\"''()' || chr(8220) || chr(8221) || ']+'"

HISTORY_CTE = MESSAGES_CTE + """
, per_file AS (
    SELECT chat_id, ts, sender, body, file_id, count(*) AS n, any_value(msg_type) AS msg_type
    FROM messages GROUP BY chat_id, ts, sender, body, file_id
),
kept AS (
    SELECT chat_id, ts, sender, body, max(n) AS k, any_value(msg_type) AS msg_type
    FROM per_file GROUP BY chat_id, ts, sender, body
),
history AS (
    SELECT chat_id, ts, sender, body, c.copy::INT AS copy, msg_type
    FROM kept, LATERAL (SELECT unnest(range(1, k + 1)) AS copy) c
),
ordered AS (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(sender) OVER w AS prev_sender
    FROM history WINDOW w AS (PARTITION BY chat_id ORDER BY ts, sender, body, copy)
)
"""

DEDUPE_OVERLAPPING_EXPORTS_SQL = HISTORY_CTE + "SELECT chat_id, ts, sender, body, copy, msg_type FROM history"

CONVERSATION_SESSIONS_SQL = HISTORY_CTE + """
, numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch(ts) - epoch(prev_ts) > 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY chat_id ORDER BY ts, sender, body, copy ROWS UNBOUNDED PRECEDING) AS session_no
    FROM ordered
)
SELECT chat_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_messages,
       count(DISTINCT sender)::BIGINT AS n_senders,
       arg_min(sender, (ts, sender, body, copy)) AS starter
FROM numbered GROUP BY chat_id, session_no
"""

CONVERSATION_SEARCH_SQL = HISTORY_CTE + f"""
, numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch(ts) - epoch(prev_ts) > 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY chat_id ORDER BY ts, sender, body, copy ROWS UNBOUNDED PRECEDING) AS session_no
    FROM ordered
),
sessions AS (SELECT *, min(ts) OVER (PARTITION BY chat_id, session_no) AS session_start FROM numbered),
uses AS (
    SELECT chat_id, session_start, lower(unnest(regexp_extract_all(body, {_WORD_RE}))) AS word
    FROM sessions WHERE msg_type = 'TEXT'
),
sizes AS (SELECT chat_id, session_start, count(*) AS len FROM uses GROUP BY 1, 2),
totals AS (SELECT count(*) AS docs, avg(len) AS avg_len FROM sizes),
hits AS (
    SELECT chat_id, session_start, word, count(*) AS f FROM uses
    WHERE word IN ('kaffee', 'pause', 'quer') GROUP BY 1, 2, 3
),
held AS (SELECT word, count(*) AS n FROM hits GROUP BY 1),
scored AS (
    SELECT chat_id, session_start, list_sort(list(word)) AS matched,
           round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / avg_len))), 6) AS score
    FROM hits JOIN held USING (word) JOIN sizes USING (chat_id, session_start), totals GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY score DESC, chat_id, session_start)::INT AS rank, chat_id, session_start, score, matched
FROM scored QUALIFY rank <= 20
"""

_REPLIES = """
, replies AS (
    SELECT chat_id, sender AS from_sender, prev_sender AS to_sender,
           (epoch(ts) - epoch(prev_ts))::BIGINT AS delay
    FROM ordered
    WHERE prev_ts IS NOT NULL AND prev_sender <> sender AND epoch(ts) - epoch(prev_ts) <= 1800
)
"""

REPLY_PAIRS_SQL = HISTORY_CTE + _REPLIES + """
SELECT chat_id, from_sender, to_sender, count(*)::BIGINT AS n_replies, avg(delay)::DOUBLE AS avg_reply_seconds
FROM replies GROUP BY 1, 2, 3
"""

SENDER_REPLY_GRAPH_EDGES_SQL = HISTORY_CTE + _REPLIES + """
SELECT from_sender, to_sender, count(*)::BIGINT AS n_replies, count(DISTINCT chat_id)::BIGINT AS n_chats,
       count(*) / sum(count(*)) OVER (PARTITION BY from_sender) AS share
FROM replies GROUP BY 1, 2
"""

RESPONSE_TIME_BY_SENDER_SQL = HISTORY_CTE + _REPLIES + """
SELECT from_sender AS sender, count(*)::BIGINT AS n_replies, avg(delay)::DOUBLE AS avg_seconds,
       list_sort(list(delay))[ceil(count(*) / 2)::BIGINT]::BIGINT AS median_seconds,
       max(delay)::BIGINT AS max_seconds
FROM replies GROUP BY from_sender
"""

COMBINED_CHAT_EXPORTS_SQL = HISTORY_CTE + """
SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY ts, sender, body, copy) AS seq,
       strftime(ts, '%d.%m.%Y, %H:%M:%S') || ': ' || sender || ': ' || body AS record FROM history
"""

YEARLY_CHAT_REVIEW_SQL = HISTORY_CTE + f"""
, dated AS (SELECT *, year(ts)::INT AS year, ts::DATE AS day FROM history),
totals AS (
    SELECT chat_id, year, count(*)::BIGINT AS n_messages, count(DISTINCT sender)::BIGINT AS n_senders FROM dated GROUP BY 1, 2
),
senders AS (
    SELECT chat_id, year, sender AS top_sender FROM dated GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY chat_id, year ORDER BY count(*) DESC, sender) = 1
),
days AS (SELECT chat_id, year, day, count(*) AS n FROM dated GROUP BY 1, 2, 3),
busiest AS (
    SELECT chat_id, year, day AS busiest_day FROM days
    QUALIFY row_number() OVER (PARTITION BY chat_id, year ORDER BY n DESC, day) = 1
),
islands AS (
    SELECT chat_id, year, day - row_number() OVER (PARTITION BY chat_id, year ORDER BY day)::INT AS island FROM days
),
streaks AS (
    SELECT chat_id, year, max(n)::INT AS longest_streak
    FROM (SELECT chat_id, year, island, count(*) AS n FROM islands GROUP BY 1, 2, 3) GROUP BY 1, 2
),
used AS (
    SELECT chat_id, year, lower(unnest(regexp_extract_all(body, {_WORD_RE}))) AS word FROM dated WHERE msg_type = 'TEXT'
),
uses AS (SELECT chat_id, year, word, count(*) AS a FROM used GROUP BY 1, 2, 3),
counts AS (
    SELECT chat_id, year, word, a, sum(a) OVER (PARTITION BY chat_id, word) - a AS b, sum(a) OVER (PARTITION BY chat_id, year) AS c,
           sum(a) OVER (PARTITION BY chat_id) - sum(a) OVER (PARTITION BY chat_id, year) AS d
    FROM uses
),
scored AS (
    SELECT chat_id, year, word, round(2 * (a * ln(a::DOUBLE * (c + d) / (c::DOUBLE * (a + b)))
           + CASE WHEN b = 0 THEN 0 ELSE b * ln(b::DOUBLE * (c + d) / (d::DOUBLE * (a + b))) END), 6) AS score
    FROM counts WHERE a * d > b * c
),
top AS (
    SELECT chat_id, year, word AS top_word FROM scored
    QUALIFY row_number() OVER (PARTITION BY chat_id, year ORDER BY score DESC, word) = 1
)
SELECT chat_id, year, n_messages, n_senders, top_sender, busiest_day, longest_streak, top_word
FROM totals JOIN senders USING (chat_id, year) JOIN busiest USING (chat_id, year) JOIN streaks USING (chat_id, year)
LEFT JOIN top USING (chat_id, year)
"""

LONGEST_SILENCES_SQL = HISTORY_CTE + """
, times AS (SELECT DISTINCT chat_id, ts FROM history),
gaps AS (
    SELECT chat_id, lag(ts) OVER (PARTITION BY chat_id ORDER BY ts) AS gap_start, ts AS gap_end FROM times
),
ranked AS (
    SELECT chat_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_seconds,
           row_number() OVER (PARTITION BY chat_id ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start) AS rank
    FROM gaps WHERE gap_start IS NOT NULL
)
SELECT chat_id, rank::INT AS rank, gap_start, gap_end, gap_seconds FROM ranked WHERE rank <= 3
"""

EXPORT_LATENESS_SQL = MESSAGES_CTE + """
, ordered_files AS (
    SELECT file_id, exported_at,
           row_number() OVER (PARTITION BY chat_id ORDER BY exported_at NULLS LAST, file_id) AS file_rank
    FROM export_files
),
m AS (SELECT m.*, f.exported_at, f.file_rank FROM messages m JOIN ordered_files f USING (file_id)),
flagged AS (
    SELECT *, min(file_rank) OVER (PARTITION BY chat_id, ts, sender, body) < file_rank AS repeated FROM m
)
SELECT file_id, chat_id, max(ts) AS last_ts, any_value(exported_at) AS exported_at,
       (epoch(any_value(exported_at)) - epoch(max(ts)))::BIGINT AS lag_seconds,
       count(*) FILTER (WHERE repeated)::BIGINT AS n_repeated
FROM flagged GROUP BY file_id, chat_id
"""

CHAT_OVERVIEW_SQL = MESSAGES_CTE + f"""
SELECT chat_id, count(*)::BIGINT AS n_messages, count(DISTINCT sender)::BIGINT AS n_senders,
       count(DISTINCT file_id)::BIGINT AS n_files, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE msg_type <> 'TEXT')::BIGINT AS n_media,
       coalesce(sum(CASE WHEN msg_type = 'TEXT' THEN len(regexp_extract_all(body, {_WORD_RE})) ELSE 0 END), 0)::BIGINT AS n_words
FROM messages GROUP BY chat_id
"""

SENDER_PROFILE_SQL = MESSAGES_CTE + f"""
, agg AS (
    SELECT sender, count(*) AS n, count(*) FILTER (WHERE msg_type = 'TEXT') AS n_text,
           count(*) FILTER (WHERE msg_type = 'IMAGE') AS n_image,
           count(*) FILTER (WHERE msg_type = 'VOICE') AS n_voice,
           count(*) FILTER (WHERE msg_type = 'VIDEO') AS n_video,
           sum(CASE WHEN msg_type = 'TEXT' THEN len(regexp_extract_all(body, {_WORD_RE})) ELSE 0 END) AS words,
           (epoch(max(ts)) - epoch(min(ts)))::BIGINT AS secs,
           count(DISTINCT chat_id) AS n_chats, count(DISTINCT ts::DATE) AS n_days
    FROM messages GROUP BY sender
)
SELECT sender, n::BIGINT AS n_messages, n_text::BIGINT AS n_text, n_image::BIGINT AS n_image,
       n_voice::BIGINT AS n_voice, n_video::BIGINT AS n_video,
       CASE WHEN n_text > 0 THEN {_sig4('words', 'n_text')} END AS avg_words,
       CASE WHEN n > 1 THEN {_sig4('secs', '(n - 1) * 60')} END AS avg_gap_minutes,
       n_chats::BIGINT AS n_chats, n_days::BIGINT AS n_active_days
FROM agg
"""

CHAT_SENDER_RANKING_SQL = MESSAGES_CTE + """
, c AS (SELECT chat_id, sender, count(*) AS n FROM messages GROUP BY 1, 2)
SELECT chat_id, sender, n::BIGINT AS n_messages,
       dense_rank() OVER (PARTITION BY chat_id ORDER BY n DESC)::INT AS rank,
       n / sum(n) OVER (PARTITION BY chat_id) AS share
FROM c
"""

TOP_WORDS_PER_SENDER_SQL = MESSAGES_CTE + """
, c AS (SELECT sender, word, count(*) AS n FROM words GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY sender ORDER BY n DESC) AS rk FROM c)
SELECT sender, word, n::BIGINT AS n_uses, rk::INT AS rank FROM r WHERE rk <= 10
"""

DISTINCTIVE_WORDS_BY_SENDER_SQL = MESSAGES_CTE + """
, uses AS (SELECT sender, word, count(*) AS a FROM words GROUP BY 1, 2),
counts AS (
    SELECT sender, word, a, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY sender) AS c,
           sum(a) OVER () - sum(a) OVER (PARTITION BY sender) AS d
    FROM uses
),
scored AS (
    SELECT sender, word, a, b, 2 * (a * ln(a::DOUBLE * (c + d) / (c::DOUBLE * (a + b)))
           + CASE WHEN b = 0 THEN 0 ELSE b * ln(b::DOUBLE * (c + d) / (d::DOUBLE * (a + b))) END) AS score
    FROM counts WHERE a * d > b * c
)
SELECT sender, row_number() OVER (PARTITION BY sender ORDER BY score DESC, word)::INT AS rank, word,
       a::BIGINT AS n_uses, b::BIGINT AS n_others, score
FROM scored QUALIFY rank <= 10
"""

_PERIODS = r"""
, notices AS (
    SELECT chat_id, ts::TIMESTAMP AS ts,
           regexp_replace(split_part(record, chr(10), 1), '^[0-9.]+, [0-9:]+: ', '') AS notice
    FROM classified WHERE reason = 'system_notice'
),
named AS (
    SELECT chat_id, ts, notice LIKE '_% hat die Gruppe verlassen' AS leaves,
           CASE WHEN notice LIKE '_% hat die Gruppe verlassen' THEN regexp_extract(notice, '^(.+) hat die Gruppe verlassen$', 1)
                WHEN notice LIKE '_% ist beigetreten' THEN regexp_extract(notice, '^(.+) ist beigetreten$', 1)
                WHEN notice LIKE '_% hat _% hinzugefügt' THEN regexp_extract(notice, '^.+? hat (.+) hinzugefügt$', 1) END AS name
    FROM notices
),
events AS (
    SELECT DISTINCT chat_id, coalesce(canonical, name) AS member, ts, leaves
    FROM named LEFT JOIN aliases ON alias = name WHERE name IS NOT NULL
),
stays AS (
    SELECT *, coalesce(sum(leaves::INT) OVER (PARTITION BY chat_id, member ORDER BY ts, leaves
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stay
    FROM events
),
periods AS (
    SELECT chat_id, member, min(ts) FILTER (NOT leaves) AS joined_at, max(ts) FILTER (leaves) AS left_at
    FROM stays GROUP BY chat_id, member, stay
)
"""

GROUP_MEMBERSHIP_PERIODS_SQL = MESSAGES_CTE + _PERIODS + "SELECT * FROM periods"

# Periods, and a stay without begin and end for writers who have none.
_STAYS = _PERIODS + """
, present AS (
    SELECT chat_id, member, coalesce(joined_at, TIMESTAMP '0001-01-01') AS joined_at,
           coalesce(left_at, TIMESTAMP '9999-01-01') AS left_at FROM periods
    UNION ALL
    SELECT DISTINCT chat_id, sender, TIMESTAMP '0001-01-01', TIMESTAMP '9999-01-01' FROM messages
    WHERE (chat_id, sender) NOT IN (SELECT (chat_id, member) FROM periods)
)
"""

CONVERSATION_AUDIENCE_SQL = HISTORY_CTE + _STAYS + """
, numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch(ts) - epoch(prev_ts) > 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY chat_id ORDER BY ts, sender, body, copy ROWS UNBOUNDED PRECEDING) AS session_no
    FROM ordered
),
sessions AS (
    SELECT chat_id, session_no, min(ts) AS session_start, max(ts) AS session_end FROM numbered GROUP BY 1, 2
),
listed AS (
    SELECT s.chat_id, s.session_start, p.member, 0 AS n FROM sessions s JOIN present p
    ON p.chat_id = s.chat_id AND p.joined_at <= s.session_end AND p.left_at >= s.session_start
    UNION ALL
    SELECT s.chat_id, s.session_start, n.sender, 1 FROM sessions s JOIN numbered n USING (chat_id, session_no)
)
SELECT chat_id, session_start, member, sum(n)::BIGINT AS n_messages FROM listed GROUP BY 1, 2, 3
"""

GROUP_SIZE_AT_MESSAGE_SQL = MESSAGES_CTE + _STAYS + """
, moments AS (SELECT DISTINCT chat_id, ts::TIMESTAMP AS ts, sender FROM messages),
people AS (
    SELECT m.*, p.member FROM moments m JOIN present p
    ON p.chat_id = m.chat_id AND m.ts BETWEEN p.joined_at AND p.left_at
    UNION SELECT *, sender FROM moments
),
sizes AS (SELECT chat_id, ts, sender, count(DISTINCT member) AS n_members FROM people GROUP BY 1, 2, 3)
SELECT file_id, line_no, m.chat_id, m.ts, n_members FROM messages m JOIN sizes s USING (chat_id, ts, sender)
"""

WEEKDAY_HOUR_HEATMAP_SQL = MESSAGES_CTE + """
SELECT (dayofweek(ts) + 1)::INT AS weekday, hour(ts)::INT AS hour, count(*)::BIGINT AS n_messages,
       count(DISTINCT sender)::BIGINT AS n_senders
FROM messages GROUP BY 1, 2
"""

VOCABULARY_GROWTH_SQL = MESSAGES_CTE + """
, wm AS (SELECT word, date_trunc('month', ts)::DATE AS month FROM words),
firsts AS (SELECT word, min(month) AS month FROM wm GROUP BY word),
usage AS (SELECT month, count(*) AS n_uses, count(DISTINCT word) AS n_distinct FROM wm GROUP BY month),
news AS (SELECT month, count(*) AS n_new FROM firsts GROUP BY month)
SELECT u.month, u.n_uses::BIGINT AS n_uses, u.n_distinct::BIGINT AS n_distinct,
       coalesce(n.n_new, 0)::BIGINT AS n_new_words,
       sum(coalesce(n.n_new, 0)) OVER (ORDER BY u.month)::BIGINT AS vocabulary_size
FROM usage u LEFT JOIN news n USING (month)
"""

WORD_FIRST_USE_BY_WORD_SQL = MESSAGES_CTE + """
SELECT word, arg_min(ts, (ts, file_id, line_no, pos)) AS first_ts,
       arg_min(sender, (ts, file_id, line_no, pos)) AS first_sender,
       count(*)::BIGINT AS n_uses, count(DISTINCT sender)::BIGINT AS n_senders
FROM words GROUP BY word
"""

MEDIA_SHARE_BY_MONTH_SQL = MESSAGES_CTE + """
SELECT chat_id, date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE msg_type = 'IMAGE')::BIGINT AS n_image,
       count(*) FILTER (WHERE msg_type = 'VOICE')::BIGINT AS n_voice,
       count(*) FILTER (WHERE msg_type = 'VIDEO')::BIGINT AS n_video,
       count(*) FILTER (WHERE msg_type <> 'TEXT') / count(*) AS media_share
FROM messages GROUP BY 1, 2
"""

SENDER_ACTIVITY_SPAN_SQL = MESSAGES_CTE + """
SELECT chat_id, sender, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS n_messages,
       count(DISTINCT date_trunc('month', ts))::BIGINT AS n_active_months,
       count(DISTINCT ts::DATE)::BIGINT AS n_active_days
FROM messages GROUP BY 1, 2
"""

CHURNED_SENDERS_SQL = MESSAGES_CTE + """
SELECT sender, count(*) FILTER (WHERE year(ts) = 2018)::BIGINT AS n_messages, max(ts) AS last_ts
FROM messages GROUP BY sender
HAVING count(*) FILTER (WHERE year(ts) = 2018) > 0 AND count(*) FILTER (WHERE year(ts) = 2019) = 0
"""

COUNTS_ROLLUP_SQL = MESSAGES_CTE + """
SELECT 3 AS level, chat_id, sender, msg_type, count(*)::BIGINT AS n_messages FROM messages GROUP BY 2, 3, 4
UNION ALL SELECT 2, chat_id, sender, NULL, count(*)::BIGINT FROM messages GROUP BY 2, 3
UNION ALL SELECT 1, chat_id, NULL, NULL, count(*)::BIGINT FROM messages GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, NULL, count(*)::BIGINT FROM messages
"""

BIGRAM_COUNTS_SQL = MESSAGES_CTE + """
SELECT a.word AS first_word, b.word AS second_word, count(*)::BIGINT AS n_uses
FROM words a JOIN words b ON a.file_id = b.file_id AND a.line_no = b.line_no AND b.pos = a.pos + 1
GROUP BY 1, 2
"""

BURST_DAYS_SQL = MESSAGES_CTE + """
, daily AS (SELECT chat_id, ts::DATE AS day, count(*) AS n FROM messages GROUP BY 1, 2),
stats AS (SELECT chat_id, count(*) AS n_days, avg(n) AS mean, stddev_pop(n) AS sd FROM daily GROUP BY chat_id)
SELECT d.chat_id, d.day, d.n::BIGINT AS n_messages, s.mean, s.sd
FROM daily d JOIN stats s USING (chat_id)
WHERE s.n_days >= 2 AND d.n > s.mean + 3 * s.sd
"""

MESSAGE_LENGTH_BY_SENDER_SQL = MESSAGES_CTE + """
SELECT sender, count(*)::BIGINT AS n_text, avg(length(body))::DOUBLE AS avg_chars,
       max(length(body))::BIGINT AS max_chars,
       count(*) FILTER (WHERE contains(body, chr(10)))::BIGINT AS n_multiline
FROM messages WHERE msg_type = 'TEXT' GROUP BY sender
"""

UNRESOLVED_PHONE_SENDERS_SQL = MESSAGES_CTE + """
SELECT raw_sender, count(*)::BIGINT AS n_messages, count(DISTINCT chat_id)::BIGINT AS n_chats
FROM messages
WHERE regexp_full_match(replace(replace(replace(raw_sender, chr(8234), ''), chr(8236), ''), ' ', ''), '\\+[0-9]+')
  AND raw_sender NOT IN (SELECT alias FROM sender_aliases)
GROUP BY raw_sender
"""

ROLLING_ACTIVE_SENDERS_SQL = MESSAGES_CTE + """
, active AS (SELECT DISTINCT chat_id, sender, ts::DATE AS day FROM messages)
SELECT d.chat_id, d.day, count(DISTINCT a.sender)::BIGINT AS n_senders
FROM (SELECT DISTINCT chat_id, day FROM active) d
JOIN active a ON a.chat_id = d.chat_id AND a.day BETWEEN d.day - 6 AND d.day GROUP BY 1, 2
"""

MESSAGE_RANK_OVERALL_SQL = MESSAGES_CTE + """
, text AS (SELECT file_id, line_no, length(body)::BIGINT AS n_chars FROM messages WHERE msg_type = 'TEXT')
SELECT *, rank() OVER (ORDER BY n_chars DESC) AS rank,
       100.0::DOUBLE * (rank() OVER (ORDER BY n_chars) - 1) / count(*) OVER () AS percentile FROM text
"""

CROSS_CHAT_SENDERS_SQL = MESSAGES_CTE + """
SELECT sender, count(DISTINCT chat_id)::BIGINT AS n_chats, list_sort(list(DISTINCT chat_id)) AS chats
FROM messages GROUP BY sender HAVING count(DISTINCT chat_id) >= 2
"""

SENDER_VOCABULARY_SQL = MESSAGES_CTE + """
SELECT sender, count(*)::BIGINT AS n_uses, count(DISTINCT word)::BIGINT AS n_distinct,
       count(DISTINCT word) / count(*) AS ratio
FROM words GROUP BY sender
"""

MONTHLY_ACTIVE_SENDERS_SQL = MESSAGES_CTE + """
SELECT date_trunc('month', ts)::DATE AS month, count(DISTINCT sender)::BIGINT AS n_senders,
       count(DISTINCT chat_id)::BIGINT AS n_chats, count(*)::BIGINT AS n_messages
FROM messages GROUP BY 1
"""

CHAT_VOLUME_FORECAST_SQL = MESSAGES_CTE + """
, monthly AS (SELECT chat_id, date_trunc('month', ts)::DATE AS month, count(*) AS n FROM messages GROUP BY 1, 2),
span AS (SELECT chat_id, min(month) AS first, max(month) AS last FROM monthly GROUP BY chat_id),
grid AS (
    SELECT s.chat_id, s.first, s.last, g.month::DATE AS month
    FROM span s, LATERAL (SELECT unnest(range(s.first::TIMESTAMP, s.last::TIMESTAMP + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month) g
),
series AS (
    SELECT g.chat_id, g.last, datediff('month', g.first, g.month)::DOUBLE AS x, coalesce(m.n, 0)::DOUBLE AS y
    FROM grid g LEFT JOIN monthly m ON m.chat_id = g.chat_id AND m.month = g.month
),
fit AS (
    SELECT chat_id, any_value(last) AS last, count(*) AS m, coalesce(regr_slope(y, x), 0) AS b, avg(y) AS ybar, avg(x) AS xbar
    FROM series GROUP BY chat_id
)
SELECT chat_id, m::BIGINT AS n_months, last AS last_month, b AS slope, (ybar - b * xbar) + b * m AS forecast FROM fit
"""

_ALIASES = "(SELECT DISTINCT alias, canonical FROM sender_aliases)"

ALIAS_CLOSURE_SQL = f"""
WITH RECURSIVE edges AS {_ALIASES},
walk(alias, cur, hops, path, stop) AS (
    SELECT alias, canonical, 1, [alias], false FROM edges
    UNION ALL
    SELECT w.alias, e.canonical, w.hops + 1, list_append(w.path, w.cur), list_contains(w.path, w.cur)
    FROM walk w JOIN edges e ON e.alias = w.cur
    WHERE NOT w.stop
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY alias ORDER BY hops DESC) = 1)
SELECT alias,
       CASE WHEN stop THEN list_min(list_slice(path, list_position(path, path[-1]), len(path) - 1)) ELSE cur END AS resolved,
       CASE WHEN stop THEN NULL ELSE hops END::INT AS hops,
       stop AS in_cycle
FROM last
"""

SENDER_COUNTS_TRANSITIVE_ALIASES_SQL = MESSAGES_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, edges AS {_ALIASES},
walk(alias, cur, hops, path, stop) AS (
    SELECT alias, canonical, 1, [alias], false FROM edges
    UNION ALL
    SELECT w.alias, e.canonical, w.hops + 1, list_append(w.path, w.cur), list_contains(w.path, w.cur)
    FROM walk w JOIN edges e ON e.alias = w.cur
    WHERE NOT w.stop
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY alias ORDER BY hops DESC) = 1),
closure AS (
    SELECT alias, CASE WHEN stop THEN list_min(list_slice(path, list_position(path, path[-1]), len(path) - 1))
                       ELSE cur END AS resolved
    FROM last
)
SELECT coalesce(c.resolved, m.raw_sender) AS sender, count(*)::BIGINT AS n_messages
FROM messages m LEFT JOIN closure c ON c.alias = m.raw_sender GROUP BY 1
"""

CHAT_SENDER_COMPONENTS_SQL = MESSAGES_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """
, edges AS (SELECT DISTINCT chat_id, sender FROM messages),
reach(chat_id, other) AS (
    SELECT DISTINCT chat_id, chat_id FROM edges
    UNION
    SELECT r.chat_id, e2.chat_id FROM reach r
    JOIN edges e1 ON e1.chat_id = r.other JOIN edges e2 ON e2.sender = e1.sender
),
comp AS (SELECT chat_id, min(other) AS component FROM reach GROUP BY chat_id)
SELECT chat_id, component, (count(*) OVER (PARTITION BY component))::BIGINT AS n_chats FROM comp
"""

REPLY_THREAD_DEPTH_SQL = """
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM message_feed
),
feed AS (SELECT event_id, chat_id, reply_to FROM ranked WHERE rn = 1),
parent AS (
    SELECT f.event_id, f.chat_id, p.event_id AS parent FROM feed f LEFT JOIN feed p ON p.event_id = f.reply_to
),
walk(event_id, cur, depth, path, looped) AS (
    SELECT event_id, event_id, 0, [event_id], false FROM parent
    UNION ALL
    SELECT w.event_id, p.parent, w.depth + 1, list_append(w.path, p.parent), list_contains(w.path, p.parent)
    FROM walk w JOIN parent p ON p.event_id = w.cur
    WHERE p.parent IS NOT NULL AND NOT w.looped
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY depth DESC) = 1)
SELECT l.event_id, p.chat_id, CASE WHEN l.looped THEN NULL ELSE l.cur END AS root,
       CASE WHEN l.looped THEN NULL ELSE l.depth END::INT AS depth
FROM last l JOIN parent p USING (event_id)
"""

SENDER_ATTRIBUTION_BAYES_SQL = MESSAGES_CTE + f"""
, text AS (
    SELECT file_id, line_no, chat_id, sender, len(regexp_extract_all(body, {_WORD_RE})) AS n_words
    FROM messages WHERE msg_type = 'TEXT'
),
tests AS (SELECT * FROM text WHERE line_no % 5 = 0 AND n_words > 0),
train AS (SELECT * FROM text WHERE NOT (line_no % 5 = 0 AND n_words > 0)),
train_words AS (SELECT w.chat_id, w.sender, w.word FROM words w WHERE w.line_no % 5 <> 0),
c_sw AS (SELECT chat_id, sender, word, count(*) AS c_sw FROM train_words GROUP BY 1, 2, 3),
c_s AS (SELECT chat_id, sender, sum(c_sw) AS c_s FROM c_sw GROUP BY 1, 2),
v AS (SELECT chat_id, count(DISTINCT word) AS v FROM c_sw GROUP BY 1),
n_s AS (SELECT chat_id, sender, count(*) AS n_s FROM train GROUP BY 1, 2),
n AS (SELECT chat_id, sum(n_s) AS n FROM n_s GROUP BY 1),
test_counts AS (
    SELECT file_id, line_no, chat_id, word, count(*) AS cnt FROM words WHERE line_no % 5 = 0 GROUP BY 1, 2, 3, 4
),
seen AS (SELECT t.* FROM test_counts t WHERE (t.chat_id, t.word) IN (SELECT chat_id, word FROM c_sw)),
pairs AS (
    SELECT t.file_id, t.line_no, t.chat_id, s.sender AS cand,
           ln(s.n_s / n.n) AS prior, ln(coalesce(cs.c_s, 0) + coalesce(v.v, 0)) AS b
    FROM tests t JOIN n_s s ON s.chat_id = t.chat_id JOIN n ON n.chat_id = t.chat_id
    LEFT JOIN c_s cs ON cs.chat_id = s.chat_id AND cs.sender = s.sender
    LEFT JOIN v ON v.chat_id = t.chat_id
),
scored AS (
    SELECT p.file_id, p.line_no, p.chat_id, p.cand,
           p.prior + coalesce(sum(se.cnt * (ln(coalesce(c.c_sw, 0) + 1) - p.b)), 0) AS score
    FROM pairs p
    LEFT JOIN seen se ON se.file_id = p.file_id AND se.line_no = p.line_no
    LEFT JOIN c_sw c ON c.chat_id = p.chat_id AND c.sender = p.cand AND c.word = se.word
    GROUP BY p.file_id, p.line_no, p.chat_id, p.cand, p.prior, p.b
),
best AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY score DESC, cand) = 1
)
SELECT t.file_id, t.line_no, t.chat_id, t.sender, b.cand AS predicted
FROM tests t LEFT JOIN best b ON b.file_id = t.file_id AND b.line_no = t.line_no
"""

WRITE_MESSAGES_PARTITIONED_SQL = MESSAGES_CTE + """
SELECT file_id, line_no, chat_id, date_trunc('month', ts)::DATE AS month, ts, sender, body, msg_type FROM messages
"""

DAILY_ACTIVITY_SQL = HISTORY_CTE + f"""
SELECT chat_id, ts::DATE AS day, sender, msg_type, count(*)::BIGINT AS n_messages,
       sum(CASE WHEN msg_type = 'TEXT' THEN len(regexp_extract_all(body, {_WORD_RE})) ELSE 0 END)::BIGINT AS n_words
FROM history GROUP BY 1, 2, 3, 4
"""
