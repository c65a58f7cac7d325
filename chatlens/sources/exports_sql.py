"""Reference SQL (DuckDB dialect) for the ingest steps.

These statements state, in plain SQL over the raw tables registered as views
under their own names, what record assembly and parsing return. Tests run
them with DuckDB and compare with the Spark jobs. Each is a chain of common
table expressions, so the report statements can extend ``MESSAGES_CTE``.
"""

# Records: per file, a running maximum of header line numbers.
RECORDS_CTE = r"""
WITH cleaned AS (
    SELECT file_id, chat_id, line_no,
           CASE WHEN line_no = 1
                THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
                ELSE regexp_replace(line, '\r$', '') END AS text
    FROM export_lines
),
keyed AS (
    SELECT *, coalesce(max(CASE WHEN regexp_matches(text,
                   '^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2}), (\d{1,2}):(\d{2}):(\d{2}): ')
                   THEN line_no END)
               OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING), 0) AS rec_key
    FROM cleaned
),
records AS (
    SELECT file_id, rec_key AS line_no, any_value(chat_id) AS chat_id,
           string_agg(text, chr(10) ORDER BY line_no) AS record,
           count(*)::BIGINT AS n_lines
    FROM keyed GROUP BY file_id, rec_key
    HAVING rec_key <> 0 OR regexp_matches(string_agg(text, chr(10) ORDER BY line_no), '[^\n]')
),
parsed AS (
    SELECT *,
           CASE WHEN line_no = 0 THEN NULL ELSE try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
                CASE WHEN length(regexp_extract(record, '^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2}), ', 3)) = 2
                     THEN 2000 + regexp_extract(record, '^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2}), ', 3)::INT
                     ELSE regexp_extract(record, '^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2}), ', 3)::INT END,
                regexp_extract(record, '^(\d{1,2})\.(\d{1,2})\.', 2)::INT,
                regexp_extract(record, '^(\d{1,2})\.', 1)::INT,
                regexp_extract(record, '^[^,]*, (\d{1,2}):(\d{2}):(\d{2}): ', 1)::INT,
                regexp_extract(record, '^[^,]*, (\d{1,2}):(\d{2}):(\d{2}): ', 2)::INT,
                regexp_extract(record, '^[^,]*, (\d{1,2}):(\d{2}):(\d{2}): ', 3)::INT),
                '%Y-%m-%d %H:%M:%S') END AS ts,
           regexp_matches(record, '(?s)^\d{1,2}\.\d{1,2}\.(?:\d{4}|\d{2}), \d{1,2}:\d{2}:\d{2}: [^\n]*?: ') AS has_sender
    FROM records
),
classified AS (
    SELECT *, CASE WHEN line_no = 0 THEN 'no_header'
                   WHEN ts IS NULL THEN 'bad_timestamp'
                   WHEN NOT has_sender THEN 'system_notice' END AS reason
    FROM parsed
),
raw_messages AS (
    SELECT file_id, line_no, chat_id, ts::TIMESTAMP AS ts,
           regexp_extract(record, '(?s)^\d{1,2}\.\d{1,2}\.(?:\d{4}|\d{2}), \d{1,2}:\d{2}:\d{2}: ([^\n]*?): (.*)\z', 1) AS raw_sender,
           regexp_extract(record, '(?s)^\d{1,2}\.\d{1,2}\.(?:\d{4}|\d{2}), \d{1,2}:\d{2}:\d{2}: ([^\n]*?): (.*)\z', 2) AS body
    FROM classified WHERE reason IS NULL
),
aliases AS (SELECT DISTINCT alias, canonical FROM sender_aliases),
messages AS (
    SELECT m.file_id, m.line_no, m.chat_id, m.ts, coalesce(a.canonical, m.raw_sender) AS sender, m.body,
           CASE m.body WHEN '<' || chr(8206) || 'Bild weggelassen>' THEN 'IMAGE'
                       WHEN '<' || chr(8206) || 'Audio weggelassen>' THEN 'VOICE'
                       WHEN '<' || chr(8206) || 'Video weggelassen>' THEN 'VIDEO'
                       ELSE 'TEXT' END AS msg_type,
           m.raw_sender
    FROM raw_messages m LEFT JOIN aliases a ON a.alias = m.raw_sender
),
words AS (
    SELECT m.file_id, m.line_no, (w.pos - 1)::INT AS pos,
           -- full lower-casing: dotted capital I keeps its dot, a word-final capital sigma becomes final sigma
           lower(regexp_replace(replace(w.word, chr(304), 'i' || chr(775)),
                 '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}]*)' || chr(931) || '([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}]*)([^\p{Lu}\p{Ll}\p{Lt}\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}]|$)',
                 '\1' || chr(962) || '\2\3', 'g')) AS word,
           m.sender, m.chat_id, m.ts
    FROM messages m,
         LATERAL (SELECT unnest(t.arr) AS word, generate_subscripts(t.arr, 1) AS pos
                  FROM (SELECT regexp_extract_all(m.body, '[^ \t\n\r\f.,:;\-!?"''()' || chr(8220) || chr(8221) || ']+') AS arr) t) w
    WHERE m.msg_type = 'TEXT'
)
"""

MESSAGES_CTE = RECORDS_CTE

EXPORT_RECORDS_SQL = RECORDS_CTE + "SELECT file_id, line_no, chat_id, record, n_lines FROM records"

INGEST_CHAT_EXPORTS_SQL = (
    RECORDS_CTE + "SELECT file_id, line_no, chat_id, ts, sender, body, msg_type FROM messages"
)

INGEST_REJECTS_SQL = (
    RECORDS_CTE
    + "SELECT file_id, line_no, chat_id, record, reason FROM classified WHERE reason IS NOT NULL"
)

INGEST_QUALITY_BY_FILE_SQL = RECORDS_CTE + r"""
, line_stats AS (
    SELECT file_id, count(*)::BIGINT AS n_lines,
           count(*) FILTER (WHERE line LIKE '%' || chr(13))::BIGINT AS n_crlf_lines,
           bool_or(line_no = 1 AND starts_with(line, chr(65279))) AS has_bom
    FROM export_lines GROUP BY file_id
),
msg_stats AS (
    SELECT file_id, count(*)::BIGINT AS n_messages, min(ts) AS first_ts, max(ts) AS last_ts
    FROM messages GROUP BY file_id
),
rej_stats AS (
    SELECT file_id,
           count(*) FILTER (WHERE reason = 'no_header')::BIGINT AS n_no_header,
           count(*) FILTER (WHERE reason = 'system_notice')::BIGINT AS n_system_notice,
           count(*) FILTER (WHERE reason = 'bad_timestamp')::BIGINT AS n_bad_timestamp
    FROM classified WHERE reason IS NOT NULL GROUP BY file_id
)
SELECT f.file_id, f.chat_id,
       coalesce(l.n_lines, 0)::BIGINT AS n_lines,
       coalesce(m.n_messages, 0)::BIGINT AS n_messages,
       coalesce(r.n_no_header, 0)::BIGINT AS n_no_header,
       coalesce(r.n_system_notice, 0)::BIGINT AS n_system_notice,
       coalesce(r.n_bad_timestamp, 0)::BIGINT AS n_bad_timestamp,
       coalesce(l.n_crlf_lines, 0)::BIGINT AS n_crlf_lines,
       coalesce(l.has_bom, false) AS has_bom,
       m.first_ts, m.last_ts
FROM export_files f
LEFT JOIN line_stats l USING (file_id)
LEFT JOIN msg_stats m USING (file_id)
LEFT JOIN rej_stats r USING (file_id)
"""
