"""All of the original reports from one pass over the exports, and what its old readings change in them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.plans import reports, tables
from chatlens.sinks.writers import write_csv
from chatlens.sources.exports import write_ingest
from chatlens.sources.storage import run_folder, stored

#: Reports whose rows come in an order that the written file keeps.
ORDERED_REPORTS = ("monthly_trend_report", "busiest_days_report")
REPORTS = (
    "sender_message_counts_report",
    "sender_type_counts_report",
    "monthly_trend_report",
    "word_frequency_report",
    "word_by_sender_report",
    "word_by_sender_day_report",
    "first_word_use_report",
    "avg_words_per_message_report",
    "avg_gap_minutes_report",
    "busiest_days_report",
    "hourly_average_report",
    "weekday_average_report",
    "daily_average_by_sender_report",
)
#: What a report's rows are told apart by, besides word and sender.
LABELS = ("msg_type", "month_label", "day_label", "hour", "weekday", "day", "ts")
ROW = ["report", "word", "sender", "label"]


def _in_common_columns(name: str, report: DataFrame) -> DataFrame:
    """report, word, sender, label, value, growth; null where the report has no such column."""

    def column(alias: str, kind: str, *names: str):
        found = [c for c in report.columns if c in names]
        return (F.col(found[0]) if found else F.lit(None)).cast(kind).alias(alias)

    values = [c for c in report.columns if c.startswith(("n_", "avg_"))]
    return report.select(
        F.lit(name).alias("report"),
        column("word", "string", "word"),
        column("sender", "string", "sender"),
        column("label", "string", *LABELS),
        column("value", "double", *values),
        column("growth", "string", "growth"),
    )


def write_reports(spark: SparkSession, messages: str, out: str, week_year: bool = False) -> DataFrame:
    """Write every report on the messages stored in the folder ``messages`` and return all their rows together.

    Each becomes one ';'-separated file in a folder of its name below ``out``,
    replacing an earlier one. ``week_year`` labels the busiest days by
    week-based year.
    """
    found = []
    for name in REPORTS:
        options = {"week_year": week_year} if name == "busiest_days_report" else {}
        report = getattr(reports, name)(spark, messages, **options)
        if name not in ORDERED_REPORTS:
            report = stored(report, name)  # made once, for its file and for the rows returned
        write_csv(report, os.path.join(out, name), ordered=name in ORDERED_REPORTS)
        found.append(_in_common_columns(name, report))
    return reduce(DataFrame.union, found)


def report_suite(spark: SparkSession, folder: str, original_readings: bool = False) -> DataFrame:
    """Parse the exports once, store the messages and make all reports from them.

    With ``original_readings``, notices continue the message before them, hour
    12 is hour 0 and the busiest days are labelled by week-based year.
    """
    work = run_folder(spark, "report_suite")
    write_ingest(
        tables.export_lines(spark, folder),
        tables.sender_aliases(spark, folder),
        work,
        merge_notices=original_readings,
        noon_as_midnight=original_readings,
    )
    return write_reports(spark, work, os.path.join(work, "reports"), week_year=original_readings)


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report rows that only one side has or that differ in value or growth, with a status."""
    sides = old.withColumn("side", F.lit("old")).union(new.withColumn("side", F.lit("new")))
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    both = sides.groupBy(*ROW).agg(
        F.when(of("new", "side").isNull(), "old_only").when(of("old", "side").isNull(), "new_only").otherwise("changed").alias("status"),
        *(of(side, column).alias(f"{side}_{column}") for column in ("value", "growth") for side in ("old", "new")),
    )
    same = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col("old_growth").eqNullSafe(F.col("new_growth"))
    return both.where((F.col("status") != "changed") | ~same)


def compare_original_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row that the original tool's readings and the corrected ones give differently."""
    return changed_rows(report_suite(spark, folder, original_readings=True), report_suite(spark, folder))
