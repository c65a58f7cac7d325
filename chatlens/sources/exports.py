"""Chat export ingest: raw export lines -> whole records -> typed messages.

A message of an export starts with a header line and runs over every
following line up to the next header. Files can be far larger than one task,
so records are assembled without ever putting a whole file into one task:

1. Lines are cut into blocks of ``block_lines`` consecutive line numbers and
   shuffled once by ``(file_id, block)``. Inside a block a running maximum of
   header line numbers gives each line the header it belongs to.
2. Lines are folded into record fragments per ``(file_id, block, header)``;
   this reuses the partitioning of step 1, so no further shuffle of text.
3. A tiny table with one row per block carries the last header of earlier
   blocks forward; it tells which lines belong to a record that crosses the
   edge of a block.
4. Only those few lines are shuffled again and put together; all other
   fragments already are whole records.

The result does not depend on block size, partitioning or file order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.functions.columns import (
    RECORD_TIME_PATTERN,
    classify,
    clean_line,
    is_header,
)

# 64Ki lines per block: a block is a bounded unit of work (a few MB of text),
# and the per-block table stays about 1/65536 of the line count.
DEFAULT_BLOCK_LINES = 65536

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("chat_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("chat_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("exported_by", T.StringType()),
    ]
)

SENDER_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("canonical", T.StringType()),
    ]
)

_PLACE = [
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("chat_id", T.StringType()),
]
MESSAGES_SCHEMA = T.StructType(
    [
        *_PLACE,
        T.StructField("ts", T.TimestampNTZType()),
        *[T.StructField(name, T.StringType()) for name in ("sender", "body", "msg_type")],
    ]
)
REJECTS_SCHEMA = T.StructType([*_PLACE, *[T.StructField(name, T.StringType()) for name in ("record", "reason")]])
MESSAGE_COLUMNS = MESSAGES_SCHEMA.names
REJECT_COLUMNS = REJECTS_SCHEMA.names

_TO_THE_END = 2147483647


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export lines (file_id, chat_id, line_no, line) with a declared schema."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_FILES_SCHEMA).parquet(path)


def read_sender_aliases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SENDER_ALIASES_SCHEMA).parquet(path)


def _join_texts(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p["text"]), "\n")


def assemble_records(
    lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, merge_notices: bool = False
) -> DataFrame:
    """Whole records, one per header line, plus one (line_no 0) for non-blank
    text before a file's first header.

    With ``merge_notices`` a system notice (a time-stamped line without a
    sender) is appended to the record before it instead of starting its own,
    which reproduces outputs of the original exporter's reader.

    Columns: file_id, line_no, chat_id, record, n_lines.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be positive")
    cleaned = lines.select(
        "file_id",
        "chat_id",
        "line_no",
        clean_line(F.col("line"), F.col("line_no")).alias("text"),
    ).select(
        "file_id",
        "chat_id",
        "line_no",
        "text",
        F.floor(F.col("line_no") / F.lit(block_lines)).cast("long").alias("block"),
        F.when(is_header(F.col("text"), merge_notices), F.col("line_no")).alias("hdr"),
    )
    in_block = (
        Window.partitionBy("file_id", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    keyed = cleaned.withColumn("local_key", F.max("hdr").over(in_block))

    # Same (file_id, block) clustering as the window: no new shuffle.
    frags = keyed.groupBy("file_id", "block", "local_key", "chat_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
    ).select(
        "file_id", "block", "local_key", "chat_id", "n_lines", _join_texts(F.col("parts")).alias("text")
    )

    # One row per block from plain aggregates of its lines (combined map-side,
    # no sort): its first and last header, the last one before it, and whether
    # the next block opens inside a record (its first line is no header).
    per_file = Window.partitionBy("file_id").orderBy("block")
    blocks = (
        cleaned.groupBy("file_id", "block")
        .agg(
            F.min("hdr").alias("first_hdr"),
            F.max("hdr").alias("last_hdr"),
            F.coalesce(F.min("line_no") < F.min("hdr"), F.lit(True)).alias("lead_cont"),
        )
        .select(
            "file_id",
            "block",
            "first_hdr",
            "last_hdr",
            F.max("last_hdr")
            .over(per_file.rowsBetween(Window.unboundedPreceding, -1))
            .alias("carry"),
            F.coalesce(F.lead("lead_cont").over(per_file), F.lit(False)).alias("next_cont"),
        )
    )

    goes_on = (F.col("local_key") == F.col("last_hdr")) & F.col("next_cont")
    whole = (
        frags.where("local_key is not null")
        .join(blocks.select("file_id", "block", "last_hdr", "next_cont"), ["file_id", "block"])
        .where(~goes_on)
        .select("file_id", F.col("local_key").alias("line_no"), "chat_id", F.col("text").alias("record"), "n_lines")
    )
    # Records that cross a block's edge are put together from their lines, which
    # are picked with the table of blocks: the bulk of the text is sorted and
    # folded once, above. The table is small in each partition, so it is hashed.
    leads = F.col("first_hdr").isNull() | (F.col("line_no") < F.col("first_hdr"))
    trails = F.col("next_cont") & ((F.col("hdr") == F.col("last_hdr")) | (F.col("line_no") > F.col("last_hdr")))
    stitched = (
        cleaned.join(blocks.hint("shuffle_hash"), ["file_id", "block"])
        .where(leads | trails)
        .groupBy("file_id", F.when(leads, F.coalesce("carry", F.lit(0))).otherwise(F.col("last_hdr")).alias("line_no"), "chat_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sort_array(F.collect_list(F.struct(F.col("line_no").alias("at"), "text"))).alias("parts"),
        )
        .select("file_id", "line_no", "chat_id", _join_texts(F.col("parts")).alias("record"), "n_lines")
    )
    records = whole.unionByName(stitched)
    # Text before the first header is kept only when some line is non-blank.
    return records.filter((F.col("line_no") != 0) | F.col("record").rlike("[^\n]"))


def parse_records(records: DataFrame, noon_as_midnight: bool = False) -> DataFrame:
    """Split each record into time, sender and body, and give a reject reason.

    Adds ts, sender, body and reason (null for an accepted record). The reason
    is no_header for text before the first header, bad_timestamp when the
    header's fields are no real calendar time, and system_notice when the
    header line has no ": " after the time (no sender).

    ``noon_as_midnight`` reads hour 12 as hour 0, as a 12-hour clock field
    without a day-half marker does; it reproduces outputs of the original
    exporter's parser. Other hours are unchanged.
    """
    rec = F.col("record")
    # Searched once for each record: a filter can't be moved below inline, which would repeat the search for every field.
    header = F.regexp_extract(rec, RECORD_TIME_PATTERN, 0)
    rest = F.substring(rec, F.char_length("header") + 1, F.lit(_TO_THE_END))
    found = records.withColumn("header", header).withColumn("rest", F.when(F.col("header") != "", rest))
    numbers = F.split("header", "[^0-9]+").alias("numbers")
    sender = F.substring_index("rest", ": ", 1)  # all of it if there is no ": "
    named = F.col("rest").contains(": ") & ~sender.contains("\n")
    split = found.select(*records.columns, "rest", F.inline(F.array(F.struct(numbers, F.when(named, sender).alias("sender")))))

    day, month, year, hour, minute, second = (F.get("numbers", F.lit(i)).try_cast("int") for i in range(6))
    if noon_as_midnight:
        hour = F.when(hour == 12, F.lit(0)).otherwise(hour)
    # A two-digit year yy means 20yy; four digits are taken as written.
    year = F.when(F.char_length(F.get("numbers", F.lit(2))) == 2, year + 2000).otherwise(year)
    # make_timestamp would roll second 60 into the next minute; it is invalid here.
    ts = F.when(
        (F.col("line_no") > 0) & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )
    parsed = split.select(
        *records.columns,
        ts.alias("ts"),
        "sender",
        F.substring("rest", F.char_length("sender") + 3, F.lit(_TO_THE_END)).alias("body"),
    )
    reason = (
        F.when(F.col("line_no") == 0, F.lit("no_header"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("sender").isNull(), F.lit("system_notice"))
    )
    return parsed.withColumn("reason", reason)


def distinct_aliases(aliases: DataFrame) -> DataFrame:
    """One row per alias. Repeated rows are copies; an alias never maps to two names."""
    return aliases.select("alias", "canonical").distinct()


def resolve_aliases(df: DataFrame, aliases: DataFrame, column: str = "sender") -> DataFrame:
    """Replace a sender by its canonical name where an alias equals it exactly (one step)."""
    lookup = distinct_aliases(aliases)
    cols = [c for c in df.columns]
    joined = df.join(lookup, df[column] == lookup["alias"], "left")
    return joined.select(
        *[
            F.coalesce(lookup["canonical"], df[column]).alias(column) if c == column else df[c]
            for c in cols
        ]
    )


def classify_messages(df: DataFrame) -> DataFrame:
    return df.withColumn("msg_type", classify(F.col("body")))


def extract_messages(parsed: DataFrame) -> DataFrame:
    """Accepted records as raw messages (sender not yet alias-resolved)."""
    return parsed.filter(F.col("reason").isNull()).select(
        "file_id", "line_no", "chat_id", "ts", "sender", "body"
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parsed_records(
    lines: DataFrame,
    block_lines: int = DEFAULT_BLOCK_LINES,
    merge_notices: bool = False,
    noon_as_midnight: bool = False,
) -> DataFrame:
    """Records assembled from export lines and parsed, with reject reasons."""
    return parse_records(assemble_records(lines, block_lines, merge_notices), noon_as_midnight)


def raw_messages(
    lines: DataFrame,
    block_lines: int = DEFAULT_BLOCK_LINES,
    merge_notices: bool = False,
    noon_as_midnight: bool = False,
) -> DataFrame:
    """Accepted messages with the sender as written in the export."""
    return extract_messages(parsed_records(lines, block_lines, merge_notices, noon_as_midnight))


def ingest_messages(
    lines: DataFrame,
    aliases: DataFrame,
    block_lines: int = DEFAULT_BLOCK_LINES,
    merge_notices: bool = False,
    noon_as_midnight: bool = False,
) -> DataFrame:
    """Typed, alias-resolved, classified messages: one row per accepted record.

    Columns: file_id, line_no, chat_id, ts, sender, body, msg_type.
    Repeated messages and overlapping exports are all kept. The two flags
    reproduce the original exporter's reading (see ``assemble_records`` and
    ``parse_records``); both are off by default.
    """
    msgs = resolve_aliases(raw_messages(lines, block_lines, merge_notices, noon_as_midnight), aliases)
    return classify_messages(msgs).select(*MESSAGE_COLUMNS)


def ingest_rejects(
    lines: DataFrame,
    block_lines: int = DEFAULT_BLOCK_LINES,
    merge_notices: bool = False,
    noon_as_midnight: bool = False,
) -> DataFrame:
    """Every record that ingest refuses, with its reason."""
    return rejected_records(parsed_records(lines, block_lines, merge_notices, noon_as_midnight))


def read_messages(spark: SparkSession, lines_path: str, aliases_path: str) -> DataFrame:
    """Messages parsed straight from export lines and an alias table on storage."""
    return ingest_messages(read_export_lines(spark, lines_path), read_sender_aliases(spark, aliases_path))


def write_ingest(
    lines: DataFrame,
    aliases: DataFrame,
    out_dir: str,
    block_lines: int = DEFAULT_BLOCK_LINES,
    merge_notices: bool = False,
    noon_as_midnight: bool = False,
) -> None:
    """Ingest export lines into ``out_dir/messages`` with ``out_dir/rejects`` beside it.

    Records are assembled and parsed once (kept on local disk while both
    tables are written); each table is overwritten, never appended to.
    """
    parsed = parsed_records(lines, block_lines, merge_notices, noon_as_midnight).persist(StorageLevel.DISK_ONLY)
    try:
        msgs = classify_messages(resolve_aliases(extract_messages(parsed), aliases)).select(*MESSAGE_COLUMNS)
        msgs.write.mode("overwrite").parquet(f"{out_dir}/messages")
        rejected_records(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    finally:
        parsed.unpersist()
