"""Command line: parse chat exports and write one report.

    python -m chatlens report NAME --tables DIR --out PATH [--format csv|txt]
                                   [--pattern REGEX] [--days N] [--name TEXT]
    python -m chatlens ingest --tables DIR --out DIR [--merge-notices] [--noon-as-midnight]

``--tables`` is a folder holding export_lines.parquet and sender_aliases.parquet
(and export_files.parquet for the reports that need it), or the output of
``ingest``, whose stored messages the reports then read instead of parsing again. Reports are written as
one ';'-separated file without header (csv) or as '(a,b,c)' text lines (txt,
the default); the output folder is replaced on every run.

``--merge-notices``, ``--noon-as-midnight`` (ingest) and ``--week-year``
(busiest_days_report) reproduce the original exporter's readings: system
notices joined to the message before them, hour 12 read as 0, and days
labelled by week-based year.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chatlens.plans import reports, tables
from chatlens.plans.report_suite import ORDERED_REPORTS
from chatlens.sinks.writers import write_report
from chatlens.sources.exports import write_ingest


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chatlens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report and write it")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--format", default="txt")
    rep.add_argument("--pattern")
    rep.add_argument("--days", type=int)
    rep.add_argument("--name", dest="sender_name")
    rep.add_argument("--multi-file", action="store_true", help="one part file per task")
    rep.add_argument("--week-year", action="store_true", help="label days by week-based year")
    ing = sub.add_parser("ingest", help="parse exports into messages and rejects tables")
    ing.add_argument("--tables", required=True)
    ing.add_argument("--out", required=True)
    ing.add_argument("--merge-notices", action="store_true", help="join system notices to the message before")
    ing.add_argument("--noon-as-midnight", action="store_true", help="read hour 12 as hour 0")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("chatlens").getOrCreate()
    if args.command == "ingest":
        write_ingest(
            tables.export_lines(spark, args.tables),
            tables.sender_aliases(spark, args.tables),
            args.out,
            merge_notices=args.merge_notices,
            noon_as_midnight=args.noon_as_midnight,
        )
        return
    fn = getattr(reports, args.name)
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    week_year = True if args.week_year else None
    for key, value in (
        ("pattern", args.pattern),
        ("days", args.days),
        ("name", args.sender_name),
        ("week_year", week_year),
    ):
        if value is not None:
            if key not in accepted:
                parser.error(f"{args.name} takes no --{key.replace('_', '-')}")
            kwargs[key] = value
    write_report(
        fn(spark, args.tables, **kwargs),
        args.out,
        args.format,
        single_file=not args.multi_file,
        ordered=args.name in ORDERED_REPORTS,
    )


if __name__ == "__main__":
    main()
