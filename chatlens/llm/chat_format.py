"""Format conversations for training: one string with marked turns and a loss mask.

Every turn becomes ``<s>role``, a line break, its text and ``</s>``. A turn's
content is a list of typed parts. Text parts are written out, with control
strings in them made harmless; images, audio and documents leave a placeholder
each, and what it stands for is recorded in the same order. All of it is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
MEDIA = ("image", "audio", "document")
PART_TYPE = (
    "struct<kind: string, text: string, ref: string, width: long, height: long, seconds: double, pages: long>"
)
#: Sides of the square of pixels behind one token; tokens for a second of audio and for a page.
PATCH, TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 256
#: Strings with a meaning to models of this format: a bracket, then one of these.
_CONTROL = r"(/?(?:s>|(?:image|audio|document)>|INST\]))"


def escape(text: Column) -> Column:
    """Put a backslash behind the bracket of every control string, one more if some are there."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def text_content(text: Column) -> Column:
    """The content of a turn that consists of one text."""
    empty = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *empty).cast(PART_TYPE))


def _is_media(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*MEDIA), F.lit(False))


def _content_text(content: Column) -> Column:
    """The text of a turn. Neighbouring text parts are joined first, as a control string may lie across them."""

    def add(done: Column, part: Column) -> Column:
        placeholder = F.concat(done["closed"], escape(done["open"]), F.lit("<"), part["kind"], F.lit(">"))
        closed = F.when(_is_media(part), placeholder).otherwise(done["closed"])
        still_open = F.when(_is_media(part), "").otherwise(F.concat(done["open"], F.coalesce(part["text"], F.lit(""))))
        return F.struct(closed.alias("closed"), still_open.alias("open"))

    nothing = F.struct(F.lit("").alias("closed"), F.lit("").alias("open"))
    several = F.aggregate(content, nothing, add, lambda done: F.concat(done["closed"], escape(done["open"])))
    one_text = (F.size(content) == 1) & ~_is_media(content[0])
    return F.when(one_text, F.coalesce(escape(content[0]["text"]), F.lit(""))).otherwise(several)


def _tokens(part: Column) -> Column:
    """How many tokens take the place of a placeholder; 1 where its size is unknown."""
    tiles = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    size = (
        F.when(part["kind"] == "image", tiles)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * TOKENS_A_SECOND))
        .otherwise(part["pages"] * TOKENS_A_PAGE)
    )
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def _attachment(part: Column) -> Column:
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), _tokens(part).alias("tokens"))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """conv_id, formatted, loss_spans, attachments: one row for each conversation.

    ``turns`` has conv_id, turn, role and content, an array of PART_TYPE.
    Turns follow each other by ``turn``, equal ones by role and text.
    ``loss_spans`` (start, length; in characters) covers the text of each turn
    whose role is ``learn_from``. ``attachments`` (kind, ref, tokens) lists
    what the placeholders stand for, in order. A null role, text or content is
    empty; line breaks in a role become spaces; parts of unknown kinds count as
    text. Rows without conv_id form one conversation. Other columns are ignored.
    """
    content = F.coalesce(F.col("content").cast(f"array<{PART_TYPE}>"), F.array().cast(f"array<{PART_TYPE}>"))
    parts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"))
    rendered = parts.select(
        "conv_id",
        "turn",
        "role",
        _content_text(F.col("content")).alias("text"),
        F.transform(F.filter("content", _is_media), _attachment).alias("attachments"),
        F.concat(F.lit(START), escape(F.translate("role", "\r\n", "  ")), F.lit("\n")).alias("head"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("text") + len(END)
    placed = rendered.withColumn("at", F.coalesce(F.sum(length).over(in_order), F.lit(0)))
    turn = F.struct(
        "at",
        F.concat("head", "text", F.lit(END)).alias("formatted"),
        F.struct((F.col("at") + F.length("head")).alias("start"), F.length("text").cast("long").alias("length")).alias("span"),
        (F.col("role") == learn_from).alias("learned"),
        "attachments",
    )
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id",
        F.concat_ws("", "turns.formatted").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, placeholders left as they are."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece.startswith(START))
    role = lambda piece: F.substring_index(piece, "\n", 1)
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.substr(role(piece), F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(piece, F.length(role(piece)) + 2)).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])))
