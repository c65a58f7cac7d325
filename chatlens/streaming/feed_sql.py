"""Reference SQL (DuckDB dialect) for the final results of the feed streaming jobs.

Each statement reads the whole message_feed table at once; a streaming job,
once every row has arrived, must end with the same rows.
"""

DEDUPED_FEED_CTE = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM message_feed
),
feed AS (
    SELECT event_id, chat_id, sender, sent_at, received_at, kind, body, reply_to FROM ranked WHERE rn = 1
)
"""

FEED_DEDUP_STREAM_SQL = DEDUPED_FEED_CTE + "SELECT * FROM feed"

FEED_HOURLY_COUNTS_STREAM_SQL = DEDUPED_FEED_CTE + """
SELECT chat_id, date_trunc('hour', sent_at) AS window_start,
       date_trunc('hour', sent_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE kind = 'text')::BIGINT AS n_text,
       count(DISTINCT sender)::BIGINT AS n_senders
FROM feed GROUP BY 1, 2
"""

FEED_LATE_ARRIVALS_STREAM_SQL = DEDUPED_FEED_CTE + """
SELECT chat_id, sent_at::DATE AS day, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE epoch(received_at) - epoch(sent_at) > 3600)::BIGINT AS n_late,
       max(epoch(received_at) - epoch(sent_at))::BIGINT AS max_delay_seconds
FROM feed GROUP BY 1, 2
"""

FEED_DAILY_ACTIVE_SENDERS_STREAM_SQL = DEDUPED_FEED_CTE + """
SELECT sent_at::DATE AS day, count(*)::BIGINT AS n_messages,
       count(DISTINCT sender)::BIGINT AS n_senders, count(DISTINCT chat_id)::BIGINT AS n_chats
FROM feed GROUP BY 1
"""

FEED_SENDER_SESSIONS_STREAM_SQL = DEDUPED_FEED_CTE + """
, ordered AS (
    SELECT chat_id, sender, sent_at,
           lag(sent_at) OVER (PARTITION BY chat_id, sender ORDER BY sent_at, event_id) AS prev
    FROM feed WHERE sender IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch(sent_at) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY chat_id, sender ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS session_no
    FROM ordered
)
SELECT chat_id, sender, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*)::BIGINT AS n_messages
FROM numbered GROUP BY chat_id, sender, session_no
"""

FEED_UPSERT_MESSAGES_SQL = DEDUPED_FEED_CTE + """
SELECT event_id, chat_id, sent_at AS ts, sender, body, upper(kind) AS msg_type, reply_to FROM feed
"""

FEED_SENDER_KIND_COUNTS_STREAM_SQL = DEDUPED_FEED_CTE + """
SELECT chat_id, sender, kind, count(*)::BIGINT AS n_messages FROM feed GROUP BY 1, 2, 3
"""

FEED_REPLY_LATENCY_STREAM_SQL = DEDUPED_FEED_CTE + """
SELECT r.event_id, r.reply_to, r.chat_id, r.sender, o.sender AS original_sender,
       (epoch(r.sent_at) - epoch(o.sent_at))::BIGINT AS delay_seconds
FROM feed r JOIN feed o ON o.event_id = r.reply_to
"""

FEED_WORD_COUNTS_STREAM_SQL = DEDUPED_FEED_CTE + """
, words AS (
    SELECT lower(regexp_replace(replace(w, chr(304), 'i' || chr(775)),
                 '([\\p{Lu}\\p{Ll}\\p{Lt}][\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}]*)' || chr(931) || '([\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}]*)([^\\p{Lu}\\p{Ll}\\p{Lt}\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}]|$)',
                 '\\1' || chr(962) || '\\2\\3', 'g')) AS word
    FROM (SELECT unnest(regexp_extract_all(body, '[^ \\t\\n\\r\\f.,:;\\-!?"''()' || chr(8220) || chr(8221) || ']+')) AS w
          FROM feed WHERE body IS NOT NULL)
)
SELECT word, count(*)::BIGINT AS n_uses FROM words GROUP BY word
"""

UNANSWERED_MESSAGES_STREAM_SQL = DEDUPED_FEED_CTE + """
, known AS (SELECT * FROM feed WHERE sender IS NOT NULL)
SELECT event_id, chat_id, sender, sent_at, received_at + INTERVAL 1800 SECOND AS due
FROM known m
WHERE kind = 'text' AND received_at + INTERVAL 1800 SECOND <= (SELECT max(received_at) FROM message_feed)
  AND NOT EXISTS (
    SELECT 1 FROM known a WHERE a.chat_id = m.chat_id AND a.sender <> m.sender AND a.sent_at >= m.sent_at
    AND a.received_at BETWEEN m.received_at AND m.received_at + INTERVAL 1800 SECOND
)
"""

FEED_REPLY_JOIN_STREAM_SQL = DEDUPED_FEED_CTE + """
SELECT r.event_id, r.reply_to, r.chat_id, r.sender, o.sender AS original_sender,
       date_diff('second', o.sent_at, r.sent_at)::BIGINT AS delay_seconds
FROM feed r JOIN feed o ON o.event_id = r.reply_to
WHERE r.received_at BETWEEN o.received_at - INTERVAL 1 DAY AND o.received_at + INTERVAL 1 DAY
"""
