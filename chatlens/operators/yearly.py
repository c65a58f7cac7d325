"""A look back on each chat's year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import tokens
from chatlens.operators.words import distinctive_scores

YEAR = ["chat_id", "year"]


def _most(amount: str, value: str) -> Column:
    """The value with the largest amount; of equal ones the smallest value."""
    return F.min(F.struct((-F.col(amount)).alias("rank"), value))[value]


def yearly_chat_review(history: DataFrame) -> DataFrame:
    """chat_id, year, n_messages, n_senders, top_sender, busiest_day, longest_streak, top_word, from the de-duplicated history.

    ``longest_streak`` is the largest number of dates in a row with a message.
    ``top_word`` is the word that most sets the year apart from the chat's other
    years, null where there is none. Messages are counted by sender and by date
    before a year is put together, so a busy chat is never in one place.
    """
    dated = history.select("chat_id", F.year("ts").alias("year"), F.col("ts").cast("date").alias("day"), "sender", "body", "msg_type")
    senders = dated.groupBy(*YEAR, "sender").agg(F.count(F.lit(1)).alias("n"))
    by_sender = senders.groupBy(*YEAR).agg(
        F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_senders"), _most("n", "sender").alias("top_sender")
    )
    days = dated.groupBy(*YEAR, "day").agg(F.count(F.lit(1)).alias("n"))
    busiest = days.groupBy(*YEAR).agg(_most("n", "day").alias("busiest_day"))
    # dates in a row stay the same when their number in the year is taken off; a year has 366 at most
    number = F.row_number().over(Window.partitionBy(*YEAR).orderBy("day"))
    streaks = days.withColumn("start", F.date_sub("day", number)).groupBy(*YEAR, "start").agg(F.count(F.lit(1)).alias("length"))
    longest = streaks.groupBy(*YEAR).agg(F.max("length").cast("int").alias("longest_streak"))
    words = dated.where("msg_type = 'TEXT'").select(*YEAR, F.explode(tokens(F.col("body"))).alias("word"))
    uses = words.groupBy(*YEAR, "word").agg(F.count(F.lit(1)).alias("a"))
    scored = distinctive_scores(uses, "year", within="chat_id").withColumn("score", F.round("score", 6))
    top_word = scored.groupBy(*YEAR).agg(_most("score", "word").alias("top_word"))
    return by_sender.join(busiest, YEAR).join(longest, YEAR).join(top_word, YEAR, "left").select(
        *YEAR, "n_messages", "n_senders", "top_sender", "busiest_day", "longest_streak", "top_word"
    )
