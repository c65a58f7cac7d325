"""Busiest days labelled by week-based year, on a few dates made up for the test."""

from __future__ import annotations

import datetime as dt

from chatlens.operators import activity


def test_week_year_labels_merge_dates_a_year_apart(spark):
    stamps = [
        dt.datetime(2020, 1, 1, 9, 0),  # Wednesday: week-based year 2020
        dt.datetime(2021, 1, 1, 9, 0),  # Friday: still week 53 of 2020
        dt.datetime(2018, 12, 31, 9, 0),  # Monday: week 1 of 2019
        dt.datetime(2018, 12, 31, 10, 0),
        dt.datetime(2019, 6, 15, 8, 0),
    ]
    msgs = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    plain = [tuple(r) for r in activity.busiest_days(msgs).collect()]
    assert plain == [("31122018", 2), ("15062019", 1), ("01012020", 1), ("01012021", 1)]
    weekly = [tuple(r) for r in activity.busiest_days(msgs, week_year=True).collect()]
    assert weekly == [("31122019", 2), ("01012020", 2), ("15062019", 1)]
