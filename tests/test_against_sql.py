"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from chatlens.plans import analytics_sql, reports, reports_sql
from chatlens.sources import exports_sql
from table_checks import assert_same, data_dir, duck

CASES = {
    "export_records": exports_sql.EXPORT_RECORDS_SQL,
    "ingest_chat_exports": exports_sql.INGEST_CHAT_EXPORTS_SQL,
    "ingest_rejects": exports_sql.INGEST_REJECTS_SQL,
    "ingest_quality_by_file": exports_sql.INGEST_QUALITY_BY_FILE_SQL,
    "messages_by_sender_name": reports_sql.MESSAGES_BY_SENDER_NAME_SQL,
    "word_occurrences": reports_sql.WORD_OCCURRENCES_SQL,
    "message_word_counts": reports_sql.MESSAGE_WORD_COUNTS_SQL,
    "sender_message_counts_report": reports_sql.SENDER_MESSAGE_COUNTS_REPORT_SQL,
    "sender_type_counts_report": reports_sql.SENDER_TYPE_COUNTS_REPORT_SQL,
    "monthly_message_counts": reports_sql.MONTHLY_MESSAGE_COUNTS_SQL,
    "monthly_trend_report": reports_sql.MONTHLY_TREND_REPORT_SQL,
    "word_frequency_report": reports_sql.WORD_FREQUENCY_REPORT_SQL,
    "word_by_sender_report": reports_sql.WORD_BY_SENDER_REPORT_SQL,
    "word_by_sender_day_report": reports_sql.WORD_BY_SENDER_DAY_REPORT_SQL,
    "first_word_use_report": reports_sql.FIRST_WORD_USE_REPORT_SQL,
    "avg_words_per_message_report": reports_sql.AVG_WORDS_PER_MESSAGE_REPORT_SQL,
    "avg_gap_minutes_report": reports_sql.AVG_GAP_MINUTES_REPORT_SQL,
    "busiest_days_report": reports_sql.BUSIEST_DAYS_REPORT_SQL,
    "hourly_average_report": reports_sql.HOURLY_AVERAGE_REPORT_SQL,
    "weekday_average_report": reports_sql.WEEKDAY_AVERAGE_REPORT_SQL,
    "daily_average_by_sender_report": reports_sql.DAILY_AVERAGE_BY_SENDER_REPORT_SQL,
    "message_gaps": reports_sql.MESSAGE_GAPS_SQL,
    "dedupe_overlapping_exports": analytics_sql.DEDUPE_OVERLAPPING_EXPORTS_SQL,
    "conversation_sessions": analytics_sql.CONVERSATION_SESSIONS_SQL,
    "reply_pairs": analytics_sql.REPLY_PAIRS_SQL,
    "sender_reply_graph_edges": analytics_sql.SENDER_REPLY_GRAPH_EDGES_SQL,
    "response_time_by_sender": analytics_sql.RESPONSE_TIME_BY_SENDER_SQL,
    "longest_silences": analytics_sql.LONGEST_SILENCES_SQL,
    "export_lateness": analytics_sql.EXPORT_LATENESS_SQL,
    "chat_overview": analytics_sql.CHAT_OVERVIEW_SQL,
    "sender_profile": analytics_sql.SENDER_PROFILE_SQL,
    "chat_sender_ranking": analytics_sql.CHAT_SENDER_RANKING_SQL,
    "top_words_per_sender": analytics_sql.TOP_WORDS_PER_SENDER_SQL,
    "weekday_hour_heatmap": analytics_sql.WEEKDAY_HOUR_HEATMAP_SQL,
    "vocabulary_growth": analytics_sql.VOCABULARY_GROWTH_SQL,
    "word_first_use_by_word": analytics_sql.WORD_FIRST_USE_BY_WORD_SQL,
    "media_share_by_month": analytics_sql.MEDIA_SHARE_BY_MONTH_SQL,
    "sender_activity_span": analytics_sql.SENDER_ACTIVITY_SPAN_SQL,
    "churned_senders": analytics_sql.CHURNED_SENDERS_SQL,
    "counts_rollup": analytics_sql.COUNTS_ROLLUP_SQL,
    "bigram_counts": analytics_sql.BIGRAM_COUNTS_SQL,
    "burst_days": analytics_sql.BURST_DAYS_SQL,
    "message_length_by_sender": analytics_sql.MESSAGE_LENGTH_BY_SENDER_SQL,
    "unresolved_phone_senders": analytics_sql.UNRESOLVED_PHONE_SENDERS_SQL,
    "cross_chat_senders": analytics_sql.CROSS_CHAT_SENDERS_SQL,
    "sender_vocabulary": analytics_sql.SENDER_VOCABULARY_SQL,
    "monthly_active_senders": analytics_sql.MONTHLY_ACTIVE_SENDERS_SQL,
    "chat_volume_forecast": analytics_sql.CHAT_VOLUME_FORECAST_SQL,
    "conversation_audience": analytics_sql.CONVERSATION_AUDIENCE_SQL,
    "group_size_at_message": analytics_sql.GROUP_SIZE_AT_MESSAGE_SQL,
    "rolling_active_senders": analytics_sql.ROLLING_ACTIVE_SENDERS_SQL,
    "message_rank_overall": analytics_sql.MESSAGE_RANK_OVERALL_SQL,
    "yearly_chat_review": analytics_sql.YEARLY_CHAT_REVIEW_SQL,
    "combined_chat_exports": analytics_sql.COMBINED_CHAT_EXPORTS_SQL,
    "alias_closure": analytics_sql.ALIAS_CLOSURE_SQL,
    "sender_counts_transitive_aliases": analytics_sql.SENDER_COUNTS_TRANSITIVE_ALIASES_SQL,
    "chat_sender_components": analytics_sql.CHAT_SENDER_COMPONENTS_SQL,
    "reply_thread_depth": analytics_sql.REPLY_THREAD_DEPTH_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    assert_same(getattr(reports, name)(spark, folder), duck(folder), CASES[name])


@pytest.mark.parametrize("block_lines", [1, 5, 97])
def test_records_do_not_depend_on_block_size(spark, block_lines):
    folder = data_dir("odd")
    assert_same(
        reports.export_records(spark, folder, block_lines=block_lines), duck(folder), exports_sql.EXPORT_RECORDS_SQL
    )


def test_ordered_reports_keep_order(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    for name in ("monthly_trend_report", "busiest_days_report"):
        got = [tuple(r) for r in getattr(reports, name)(spark, folder).collect()]
        assert got == con.execute(CASES[name]).fetchall()
