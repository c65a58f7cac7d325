"""The command line writes reports and ingest tables where it is told to."""

from __future__ import annotations

import glob
import os

import pytest

from chatlens.__main__ import main
from table_checks import data_dir


def test_busiest_days_csv_with_week_year(spark, scratch_dir):
    out = os.path.join(scratch_dir, "days")
    main(["report", "busiest_days_report", "--tables", data_dir("sf0.001"), "--out", out, "--format", "csv", "--week-year"])
    (part,) = glob.glob(os.path.join(out, "*.csv"))
    rows = [line.split(";") for line in open(part, encoding="utf-8").read().splitlines()]
    assert rows and all(len(r) == 2 and len(r[0]) == 8 for r in rows)
    counts = [int(r[1]) for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_ingest_with_original_readings(spark, scratch_dir):
    out = os.path.join(scratch_dir, "parsed")
    main(["ingest", "--tables", data_dir("sf0.001"), "--out", out, "--merge-notices", "--noon-as-midnight"])
    msgs = spark.read.parquet(os.path.join(out, "messages"))
    assert msgs.filter("hour(ts) = 12").count() == 0
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.filter("reason = 'system_notice'").count() == 0


def test_flag_a_report_does_not_take(spark, scratch_dir):
    with pytest.raises(SystemExit):
        main(["report", "hourly_average_report", "--tables", data_dir("sf0.001"), "--out", scratch_dir, "--week-year"])
