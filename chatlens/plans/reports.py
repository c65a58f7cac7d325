"""End-to-end jobs over a tables folder: parse the exports, then report.

Each function takes a SparkSession and the folder holding the chat tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. Optional keyword
arguments carry the report's parameters with their usual defaults.
``write_report`` in ``chatlens.sinks.writers`` stores any of them as CSV or
text lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import (
    activity,
    approx,
    attribution,
    conversation,
    graph,
    matching,
    membership,
    models,
    names,
    pseudonyms,
    search,
    summary,
    word_vectors,
    words,
    yearly,
)
from chatlens.operators.quality import ingest_quality_by_file as quality_by_file
from chatlens.plans import tables
from chatlens.sinks.chat_exports import chat_records, write_chat_exports
from chatlens.sources import exports
from chatlens.sources.feed import dedupe_feed
from chatlens.sources.storage import run_folder, stored

DEFAULT_DAYS = 1826
DEFAULT_PATTERN = "der|die|qu.*"
DEFAULT_NAME = "Ma"
DEFAULT_SEARCH = "Kaffee-Pause quer"
DEFAULT_SECRET = "demo"


# Ingest ---------------------------------------------------------------------


def _stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without their texts, parsed once for jobs that read them several times."""
    return stored(tables.messages(spark, folder).drop("body"), "messages")


def _parsed_once(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with their texts, parsed once for jobs that read them several times."""
    return stored(tables.messages(spark, folder), "messages")


def export_records(spark: SparkSession, folder: str, block_lines: int = exports.DEFAULT_BLOCK_LINES) -> DataFrame:
    return exports.assemble_records(tables.export_lines(spark, folder), block_lines)


def ingest_chat_exports(spark: SparkSession, folder: str) -> DataFrame:
    return tables.messages(spark, folder)


def messages_in_original_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Messages as the original tool read them, each with its day's label and that day's number of messages.

    System notices continue the message before them, hour 12 is hour 0 and
    days are labelled by week-based year.
    """
    messages = stored(tables.messages(spark, folder, merge_notices=True, noon_as_midnight=True), "messages")
    labelled = messages.withColumn("day_label", activity.week_year_label(F.col("ts").cast("date")))
    days = activity.busiest_days(messages, week_year=True).withColumnRenamed("n_messages", "day_messages")
    return labelled.join(days, "day_label").select(*exports.MESSAGE_COLUMNS, "day_label", "day_messages")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return exports.ingest_rejects(tables.export_lines(spark, folder))


def ingest_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality_by_file(tables.export_lines(spark, folder), tables.export_files(spark, folder))


def messages_by_sender_name(spark: SparkSession, folder: str, name: str = DEFAULT_NAME) -> DataFrame:
    return activity.filter_sender(tables.messages(spark, folder), name)


def word_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_occurrences(tables.messages(spark, folder))


def message_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.message_word_counts(tables.messages(spark, folder))


# The original reports ---------------------------------------------------------


def sender_message_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.messages_per_sender(tables.messages(spark, folder))


def sender_type_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.messages_per_sender_type(tables.messages(spark, folder))


def monthly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.messages_per_sender_month(tables.messages(spark, folder))


def monthly_trend_report(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    return activity.monthly_trend(tables.messages(spark, folder), name)


def word_frequency_report(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    return words.word_counts(tables.messages(spark, folder), pattern)


def word_by_sender_report(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return words.word_counts_by_sender(tables.messages(spark, folder), pattern)


def word_by_sender_day_report(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return words.word_counts_by_sender_day(tables.messages(spark, folder), pattern)


def first_word_use_report(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return words.first_word_use(tables.messages(spark, folder), pattern)


def avg_words_per_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.avg_words_per_message(tables.messages(spark, folder))


def avg_gap_minutes_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.avg_gap_minutes(tables.messages(spark, folder))


def busiest_days_report(spark: SparkSession, folder: str, week_year: bool = False) -> DataFrame:
    return activity.busiest_days(tables.messages(spark, folder), week_year=week_year)


def hourly_average_report(spark: SparkSession, folder: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return activity.avg_messages_by_hour(tables.messages(spark, folder), days)


def weekday_average_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.avg_messages_by_weekday(tables.messages(spark, folder))


def daily_average_by_sender_report(spark: SparkSession, folder: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return activity.avg_daily_messages_by_sender(tables.messages(spark, folder), days)


def message_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return activity.message_gaps(_stored_messages(spark, folder))


# Further reports --------------------------------------------------------------


def chat_overview(spark: SparkSession, folder: str) -> DataFrame:
    return summary.chat_overview(tables.messages(spark, folder))


def sender_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summary.sender_profile(tables.messages(spark, folder))


def chat_sender_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return summary.chat_sender_ranking(tables.messages(spark, folder))


def top_words_per_sender(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return words.top_words_per_sender(tables.messages(spark, folder), k)


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return activity.weekday_hour_heatmap(tables.messages(spark, folder))


def approx_distinct_senders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_senders_by_month(tables.messages(spark, folder))


def approx_vocabulary_size_by_chat(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_vocabulary_size_by_chat(tables.messages(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_gap_quantiles(activity.message_gaps(_stored_messages(spark, folder)))


def approx_top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return approx.approx_top_words(tables.messages(spark, folder), n)


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_message_length_quantiles(tables.messages(spark, folder))


def dedupe_overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    return conversation.dedupe_overlapping_exports(tables.messages(spark, folder))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated history, stored, as the jobs that look at neighbouring messages read it several times."""
    return stored(conversation.dedupe_overlapping_exports(tables.messages(spark, folder)), "history")


def conversation_sessions(spark: SparkSession, folder: str, gap: int = 3600) -> DataFrame:
    return conversation.conversation_sessions(_history(spark, folder), gap)


def reply_pairs(spark: SparkSession, folder: str, window: int = 1800) -> DataFrame:
    return conversation.reply_pairs(_history(spark, folder), window)


def response_time_by_sender(spark: SparkSession, folder: str, window: int = 1800) -> DataFrame:
    return conversation.response_time_by_sender(_history(spark, folder), window)


def longest_silences(spark: SparkSession, folder: str) -> DataFrame:
    return conversation.longest_silences(_history(spark, folder))


def export_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return conversation.export_lateness(tables.messages(spark, folder), tables.export_files(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return words.vocabulary_growth(tables.messages(spark, folder))


def word_first_use_by_word(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_first_use_by_word(tables.messages(spark, folder))


def media_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return summary.media_share_by_month(tables.messages(spark, folder))


def sender_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return summary.sender_activity_span(tables.messages(spark, folder))


def churned_senders(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    return summary.churned_senders(tables.messages(spark, folder), year)


def counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return summary.counts_rollup(tables.messages(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return words.bigram_counts(tables.messages(spark, folder))


def burst_days(spark: SparkSession, folder: str) -> DataFrame:
    return summary.burst_days(tables.messages(spark, folder))


def message_length_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    return summary.message_length_by_sender(tables.messages(spark, folder))


def unresolved_phone_senders(spark: SparkSession, folder: str) -> DataFrame:
    return summary.unresolved_phone_senders(tables.raw_messages(spark, folder), tables.sender_aliases(spark, folder))


def cross_chat_senders(spark: SparkSession, folder: str) -> DataFrame:
    return summary.cross_chat_senders(tables.messages(spark, folder))


def sender_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return words.sender_vocabulary(tables.messages(spark, folder))


def distinctive_words_by_sender(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return words.distinctive_words(tables.messages(spark, folder), k)


def group_membership_periods(spark: SparkSession, folder: str) -> DataFrame:
    parsed = exports.parsed_records(tables.export_lines(spark, folder))
    return membership.membership_periods(membership.membership_events(parsed, tables.sender_aliases(spark, folder)))


def _messages_and_stays(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    stored = tables.ingested(spark, folder)
    events = membership.membership_events(tables.notices(spark, stored), tables.sender_aliases(spark, folder))
    messages = tables.messages(spark, stored)
    return messages, membership.member_stays(membership.membership_periods(events), messages)


def conversation_audience(spark: SparkSession, folder: str, gap: int = 3600) -> DataFrame:
    """Who was in the group during each conversation, silent readers included."""
    messages, stays = _messages_and_stays(spark, folder)
    history = stored(conversation.dedupe_overlapping_exports(messages), "history")
    return membership.conversation_audience(history, stays, gap)


def group_size_at_message(spark: SparkSession, folder: str) -> DataFrame:
    """How many people were in the group when each message was sent."""
    return membership.group_size_at_message(*_messages_and_stays(spark, folder))


def similar_sender_names(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Sender names that are likely spellings of one person, as candidates for the alias table."""
    return names.similar_sender_names(tables.messages(spark, folder), max_distance)


def rolling_active_senders(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """How many different people took part in each chat over any seven days."""
    return summary.rolling_active_senders(tables.messages(spark, folder), days)


def message_rank_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Every text message ranked by length among the messages of all chats."""
    return summary.message_rank_overall(tables.messages(spark, tables.ingested(spark, folder)))


def yearly_chat_review(spark: SparkSession, folder: str) -> DataFrame:
    """A look back on each chat's year."""
    return yearly.yearly_chat_review(_history(spark, folder))


def combined_chat_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Join all exports of a chat into one, store them as text, and return their records."""
    records = stored(chat_records(_history(spark, folder)), "chat_records")
    write_chat_exports(records, run_folder(spark, "chat_exports"))
    return records


def conversation_search(spark: SparkSession, folder: str, text: str = DEFAULT_SEARCH, k: int = 20) -> DataFrame:
    """Index all conversations, then list those that best match the words of ``text``."""
    index = run_folder(spark, "word_index")
    search.write_word_index(_history(spark, folder), index)
    return search.search_conversations(spark, index, text, k)


def pseudonymised_messages(spark: SparkSession, folder: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Store a copy of the messages without names and phone numbers, and read it back."""
    copy = os.path.join(run_folder(spark, "pseudonymised"), "messages")
    raw = stored(tables.raw_messages(spark, folder), "raw_messages")
    shared = pseudonyms.pseudonymise(raw, tables.sender_aliases(spark, folder), secret)
    shared.select(*exports.MESSAGE_COLUMNS).write.parquet(copy)
    return spark.read.schema(exports.MESSAGES_SCHEMA).parquet(copy)


def monthly_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    return summary.monthly_active_senders(tables.messages(spark, folder))


def chat_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return summary.chat_volume_forecast(tables.messages(spark, folder))


# Graph jobs -------------------------------------------------------------------


def alias_closure(spark: SparkSession, folder: str) -> DataFrame:
    return graph.alias_closure(tables.sender_aliases(spark, folder))


def sender_counts_transitive_aliases(spark: SparkSession, folder: str) -> DataFrame:
    closure = graph.alias_closure(tables.sender_aliases(spark, folder))
    resolved = graph.resolve_transitively(tables.raw_messages(spark, folder), closure)
    return activity.messages_per_sender(resolved)


def sender_reply_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted reply edges between senders, pooled over chats (the graph PageRank walks)."""
    return graph.reply_edges(conversation.reply_pairs(_history(spark, folder)))


def reply_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reply_pagerank(conversation.reply_pairs(_history(spark, folder)))


def chat_sender_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.chat_sender_components(tables.messages(spark, folder))


def reply_thread_depth(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reply_thread_depth(dedupe_feed(tables.message_feed(spark, folder)))


# Models -----------------------------------------------------------------------


def sender_attribution_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.sender_attribution_bayes(_parsed_once(spark, folder))


def sender_attribution_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.sender_attribution_model(tables.messages(spark, folder))


def sender_style_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return models.sender_style_clusters(_parsed_once(spark, folder), k)


def word_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return word_vectors.word_embedding_neighbours(stored(tables.messages(spark, folder), "messages"))


def feed_export_matching(spark: SparkSession, folder: str) -> DataFrame:
    return matching.feed_export_matching(dedupe_feed(tables.message_feed(spark, folder)), _history(spark, folder))
