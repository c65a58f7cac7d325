"""Known names in messages: found by a join, then replaced by pseudonyms or removed.

A name is found where it stands by itself: no letter, mark or number directly
before or after it. So the letter runs of a name are whole runs of the text
too, and its first few of them serve as a join key. The join only tells which
names a text may hold; they are looked for in these few texts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import classify
from chatlens.operators.graph import alias_closure
from chatlens.sources.exports import MESSAGE_COLUMNS
from chatlens.sources.storage import checkpoint_dir, stored

REMOVED = "[removed]"

#: Names are looked up by up to this many of their letter runs.
KEY_RUNS = 4

_LETTERS = r"\p{L}\p{M}\p{N}"
_LETTER = regex.compile(f"[{_LETTERS}]")


# Single texts -----------------------------------------------------------------


def _goes_on(text: str, at: int) -> bool:
    """Whether a letter, mark or number stands at this place."""
    return 0 <= at < len(text) and _LETTER.match(text[at]) is not None


def _places(text: str, name: str) -> Iterator[int]:
    """Where the name stands by itself in the text."""
    at = text.find(name)
    while at >= 0:
        if not _goes_on(text, at - 1) and not _goes_on(text, at + len(name)):
            yield at
        at = text.find(name, at + 1)


def replace_names(text: str, names: dict[str, str | None]) -> str:
    """The text with its names replaced from left to right, the longest first where several start.

    A name without a replacement stays, and nothing inside it is replaced.
    """
    pieces, at = [], 0
    for start, _, name in sorted((start, -len(name), name) for name in names for start in _places(text, name)):
        if start >= at:
            pieces += [text[at:start], name if names[name] is None else names[name]]
            at = start + len(name)
    return "".join(pieces) + text[at:]


# Tables -------------------------------------------------------------------------


def known_names(senders: DataFrame, aliases: DataFrame, closure: DataFrame) -> DataFrame:
    """name, person: all senders, aliases and names that aliases stand for, but empty ones.

    The person is the name at the end of a name's chain of aliases, which ``closure`` lists.
    """
    names = senders.select("sender").union(aliases.select("alias")).union(aliases.select("canonical")).toDF("name")
    ends = closure.select(F.col("alias").alias("name"), "resolved")
    return names.where("name <> ''").distinct().join(ends, "name", "left").select(
        "name", F.coalesce("resolved", "name").alias("person")
    )


def _runs(text: Column) -> Column:
    """The runs of letters, marks and numbers of a text, in order."""
    return F.array_remove(F.split(text, f"[^{_LETTERS}]+"), "")


def _keys_in_texts(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """file_id, line_no, hash: the key of every name that ``text`` may hold, for keys of the given numbers of runs.

    The key of a name without runs is its first sign.
    """
    columns = [f"run{n}" for n in range(max(sizes, default=0))]
    runs = texts.select("file_id", "line_no", _runs(F.col("text")).alias("runs"))
    following = F.arrays_zip(*(F.slice("runs", n + 1, F.size("runs")).alias(column) for n, column in enumerate(columns)))
    keys = F.array(*(F.when(F.col(columns[size - 1]).isNotNull(), F.xxhash64(*columns[:size])) for size in sizes if size))
    found = []
    if columns:
        found.append(runs.select("file_id", "line_no", F.inline(following)).select("file_id", "line_no", F.explode(keys).alias("hash")))
    if 0 in sizes:
        signs = F.array_distinct(F.regexp_extract_all("text", F.lit(f"[^{_LETTERS}]"), F.lit(0)))
        found.append(texts.select("file_id", "line_no", F.explode(signs).alias("sign")).select("file_id", "line_no", F.xxhash64("sign").alias("hash")))
    return reduce(DataFrame.union, found) if found else texts.select("file_id", "line_no", F.lit(None).cast("long").alias("hash"))


def with_names_replaced(rows: DataFrame, text: str, names: DataFrame) -> DataFrame:
    """``rows`` with each of ``names`` (name, new) in the column ``text`` replaced by ``new``, or kept if that is null.

    file_id and line_no identify a row; copies of a row get the same text, null
    stays null. Names are joined with the texts by a hash of their key, so the
    driver never holds all of them. They are stored first: Spark then knows
    their size and sends few names to the texts, not the texts to the names.
    """
    runs = F.slice(_runs(F.col("name")), 1, KEY_RUNS)
    sign = F.when(F.size("runs") == 0, F.substring("name", 1, 1))
    key = F.xxhash64(sign, *(F.get("runs", F.lit(n)) for n in range(KEY_RUNS)))  # nulls don't count
    keyed = stored(names.withColumn("runs", runs).select("name", "new", F.size("runs").alias("n_runs"), key.alias("hash")), "names")
    sizes = [row["n_runs"] for row in keyed.select("n_runs").distinct().collect()]  # at most KEY_RUNS + 1 numbers
    texts = rows.where(F.length(text) > 0).select("file_id", "line_no", F.col(text).alias("text"))
    hits = (
        _keys_in_texts(texts, sizes)
        .join(keyed, "hash")
        .groupBy("file_id", "line_no")
        .agg(F.collect_set(F.struct("name", "new")).alias("hits"))
    )
    replace = F.udf(lambda value, hits: value and replace_names(value, dict(map(tuple, hits))), "string", useArrow=True)
    held = F.when(F.col("hits").isNotNull(), F.col(text))  # other texts stay out of Python
    return rows.join(hits, ["file_id", "line_no"], "left").select(
        *(F.coalesce(replace(held, "hits"), text).alias(text) if column == text else column for column in rows.columns)
    )


def pseudonym(person: Column, secret: str) -> Column:
    return F.concat(F.lit("P"), F.substring(F.sha2(F.concat(F.lit(secret), person), 256), 1, 16))


def _texts_replaced(messages: DataFrame, names: DataFrame) -> DataFrame:
    """Messages with names replaced in their texts; the placeholders of media stay."""
    is_text = F.col("msg_type") == "TEXT"
    texts = messages.withColumn("words", F.when(is_text, F.col("body")))
    return with_names_replaced(texts, "words", names).withColumn("body", F.coalesce("words", "body")).drop("words")


def pseudonymise(raw_messages: DataFrame, aliases: DataFrame, secret: str) -> DataFrame:
    """The messages with a pseudonym for every sender, and for every known name in texts.

    ``raw_messages`` have their senders as written. Known names are these, all
    aliases and the names they stand for; all names of one person, followed
    through chains of aliases, get the same pseudonym, which depends on
    ``secret``. A name is replaced where it stands by itself.
    """
    closure = stored(alias_closure(aliases), "alias_closure")
    names = known_names(raw_messages, aliases, closure).select("name", pseudonym(F.col("person"), secret).alias("new"))
    typed = raw_messages.withColumn("msg_type", classify(F.col("body")))
    ends = closure.select(F.col("alias").alias("sender"), "resolved")
    shared = _texts_replaced(typed, names).join(ends, "sender", "left")
    return shared.withColumn("sender", pseudonym(F.coalesce("resolved", "sender"), secret)).select(*MESSAGE_COLUMNS)


def names_of_person(senders: DataFrame, aliases: DataFrame, person: str | None) -> DataFrame:
    """All known names with ``new``: '[removed]' for those of the person that goes by ``person``, else null."""
    checkpoint_dir(senders.sparkSession)
    names = known_names(senders, aliases, alias_closure(aliases)).checkpoint()
    meant = names.where(F.col("name") == F.lit(person)).select("person", F.lit(REMOVED).alias("new"))
    return names.join(meant, "person", "left").select("name", "new")


def messages_without(messages: DataFrame, names: DataFrame) -> DataFrame:
    """The messages that no name to be removed has sent, with these names taken out of their texts."""
    senders = names.where("new is not null").select(F.col("name").alias("sender"))
    return _texts_replaced(messages.join(senders, "sender", "left_anti"), names).select(*messages.columns)


def rejects_without(rejects: DataFrame, names: DataFrame) -> DataFrame:
    """The rejected records that hold none of the names to be removed."""
    searched = with_names_replaced(rejects.withColumn("left", F.col("record")), "left", names)
    return searched.where(F.col("left").eqNullSafe(F.col("record"))).select(*rejects.columns)
