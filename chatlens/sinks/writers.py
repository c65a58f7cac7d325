"""Report sinks: ';'-separated CSV without header, or '(a,b,c)' text lines.

Both overwrite the output folder. Spark writes a folder of part files;
``single_file=True`` gathers the finished rows in one part file. Say
``ordered=True`` to keep the row order of a sorted report. Pass
``single_file=False`` for large results (word counts per day, say) so every
task writes its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_text(df: DataFrame, field: T.StructField) -> F.Column:
    c = F.col(field.name)
    # A wall-clock time is written as it is; date_format would move it into the session's time zone.
    if isinstance(field.dataType, T.TimestampType):
        c = F.date_format(c, TIME_FORMAT)
    elif isinstance(field.dataType, T.ArrayType):
        c = F.concat(F.lit("["), F.array_join(c, ","), F.lit("]"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def _prepare(df: DataFrame, single_file: bool, ordered: bool) -> DataFrame:
    """One partition if asked for. Only a sorted result is coalesced: its last step is the sort's
    merge, while coalescing an unsorted one would pull the whole aggregation into one task."""
    if not single_file:
        return df
    return df.coalesce(1) if ordered else df.repartition(1)


def write_csv(df: DataFrame, path: str, single_file: bool = True, ordered: bool = False) -> None:
    """';' between fields, no header; fields holding ';', quotes or line breaks are quoted."""
    out = df.select(*[_as_text(df, f).alias(f.name) for f in df.schema.fields])
    (
        _prepare(out, single_file, ordered)
        .write.mode("overwrite")
        .option("sep", ";")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )


def text_lines(df: DataFrame) -> DataFrame:
    """One '(a,b,c)' string per row, in the row order of ``df``."""
    return df.select(
        F.concat(
            F.lit("("),
            F.concat_ws(",", *[_as_text(df, f) for f in df.schema.fields]),
            F.lit(")"),
        ).alias("value")
    )


def write_text(df: DataFrame, path: str, single_file: bool = True, ordered: bool = False) -> None:
    _prepare(text_lines(df), single_file, ordered).write.mode("overwrite").text(path)


def write_report(
    df: DataFrame, path: str, fmt: str = "txt", single_file: bool = True, ordered: bool = False
) -> None:
    """Write with the CSV sink when fmt is 'csv' in any case, else as text lines."""
    if fmt is not None and fmt.lower() == "csv":
        write_csv(df, path, single_file, ordered)
    else:
        write_text(df, path, single_file, ordered)
