"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has pairs of a user turn and an assistant turn,
perhaps behind one system turn. Turns may be kept, given another role, deleted or
inserted, each at a price; a dynamic program finds the cheapest edits, and among
those the ones whose letters come first in ASCII order.

Conversations may be longer than one task can hold, so they are cut into blocks of
about the square root of the longest one. Backward costs (for each state of the
grammar, the price of what is still to come) are kept only where blocks meet:

1. Each block finds, on its own, the price of passing from any state to any other.
2. These small tables give the costs at the end of each block, from the last on.
3. Each block finds the costs at its own turns again and walks forward from every
   state in which it might begin.
4. The walks are joined from the first block on, which tells the true ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import map_rows
from chatlens.sources.storage import checkpoint_dir

#: Price of each edit, and of a truncated turn that stays.
KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Blocks have at least so many turns.
LEAST_BLOCK = 256

# States of the grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_ROLE_OF = {2: "user", 3: "assistant"}
#: The state after a new or renamed turn, which takes the role that the grammar wants.
_WANTED = (2, 2, 3, 2)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEVER = 1 << 60


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may be inserted first; two are enough to reach any state."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_WANTED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


#: Costs behind the last turn of a conversation.
_AT_END = _with_inserts([0, _NEVER, _NEVER, 0])


@lru_cache(maxsize=1 << 16)
def _edits(role: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """For one turn: the costs before it, and for each state the first edit of the cheapest ones with the state it leads to."""
    extra = TRUNCATED if fault == "t" else 0
    choices = []
    for state in _STATES:
        own = [(DELETE + after[state], "D", state)]
        if fault not in "bd":
            own.append((RENAME + extra + after[_WANTED[state]], "R", _WANTED[state]))
            if (state, role) in _KEPT:
                kept = _KEPT[state, role]
                own.append((KEEP + extra + after[kept], "K", kept))
        choices.append(own)
    costs = _with_inserts([min(own)[0] for own in choices])
    for state, own in enumerate(choices):
        own.append((INSERT + costs[_WANTED[state]], "I", _WANTED[state]))
    return costs, tuple(min(own)[1:] for own in choices)


def _costs_through(roles: str, faults: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a block, from those behind it."""
    least = min(after)  # taken off, so that few different costs come up
    after = tuple(min(cost - least, _NEVER) for cost in after)
    for role, fault in zip(reversed(roles), reversed(faults)):
        after = _edits(role, fault, after)[0]
    return tuple(min(cost + least, _NEVER) for cost in after)


def _walk(roles: str, faults: str, after: tuple[int, ...], state: int, is_last: bool) -> tuple[str, int]:
    """The letters of the cheapest edits of a block that is entered in ``state``, and the state behind it."""
    steps = []
    for role, fault in zip(reversed(roles), reversed(faults)):
        after, edits = _edits(role, fault, after)
        steps.append(edits)
    letters = []
    for edits in reversed(steps):
        letter = "I"
        while letter == "I":
            letter, state = edits[state]
            letters.append(letter)
    while is_last and state in (1, 2):
        letters.append("I")
        state = _WANTED[state]
    return "".join(letters), state


def _price_of_passing(block: dict) -> Iterator[dict]:
    ends = [tuple(0 if state == end else _NEVER for state in _STATES) for end in _STATES]
    yield {"conv_id": block["conv_id"], "at": block["at"], "prices": [cost for end in ends for cost in _costs_through(block["roles"], block["faults"], end)]}


def _costs_between(conversation: dict) -> Iterator[dict]:
    """The costs behind each block, from the prices of all later blocks."""
    after = _AT_END
    for block in reversed(conversation["blocks"]):
        yield {"at": block["at"], "after": list(after)}
        after = tuple(min(block["prices"][4 * end + state] + after[end] for end in _STATES) for state in _STATES)


def _possible_walks(block: dict) -> Iterator[dict]:
    after, states = tuple(block["after"] or _AT_END), [0] if block["is_first"] else _STATES
    walks = [_walk(block["roles"], block["faults"], after, state, block["is_last"]) for state in states]
    yield {"conv_id": block["conv_id"], "at": block["at"], "letters": [w[0] for w in walks], "ends": [w[1] for w in walks]}


def _entered_states(conversation: dict) -> Iterator[dict]:
    state = 0
    for block in conversation["blocks"]:
        yield {"at": block["at"], "entered": state}
        state = block["ends"][state]


def _edit_rows(block: dict) -> Iterator[dict]:
    """One row for each letter: the place of its turn, if it has one, and the role if that is new."""
    state, place = block["entered"] or 0, block["at"]
    roles = iter(block["roles"])
    for step, letter in enumerate(block["letters"][state]):
        own = None if letter == "I" else next(roles)
        if letter != "D":
            state = _KEPT[state, own] if letter == "K" else _WANTED[state]
        yield {
            "conv_id": block["conv_id"],
            "at": block["at"],
            "step": step,
            "edit": letter,
            "place": None if own is None else place,
            "new_role": _ROLE_OF[state] if letter in "IR" else None,
        }
        place += own is not None


def _numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, which numbers all turns in order without bringing a conversation into one task."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    dealt = filled.repartitionByRange("conv_id", "turn", "role", F.substr("text", F.lit(1), F.lit(32)))
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()).checkpoint()


def _with_faults(numbered: DataFrame) -> DataFrame:
    """conv_id, place, initial, fault: b for blank, d for duplicate, t for truncated, else a dot."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.substr("role", F.lit(1), F.lit(1))
    marks = numbered.select(
        F.struct("conv_id", F.md5(F.concat("role", F.lit("\n"), "text"))).alias("content"),
        "conv_id",
        "place",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise(".").alias("fault"),
    )
    seen = marks.where("fault <> 'b'").groupBy("content").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = seen.where("n > 1").select("content", "first").hint("rebalance")  # so that the join can split a frequent content
    joined = marks.join(repeated, marks["content"].eqNullSafe(repeated["content"]), "left")
    return joined.select("conv_id", "place", "initial", F.when(F.col("place") > F.col("first"), "d").otherwise(F.col("fault")).alias("fault"))


def _blocks(marks: DataFrame, turns_a_block: int) -> DataFrame:
    """One row for each block: conv_id, at (the place of its first turn), roles, faults, before, is_first, is_last."""
    turn = F.struct("place", "initial", "fault")
    cut = marks.groupBy("conv_id", F.floor(F.col("place") / turns_a_block)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    blocks = cut.select(
        "conv_id",
        F.col("turns")[0]["place"].alias("at"),
        F.concat_ws("", "turns.initial").alias("roles"),
        F.concat_ws("", "turns.fault").alias("faults"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("at")
    before = F.lag(F.right("roles", F.lit(1))).over(in_order)
    return blocks.select("*", before.alias("before"), before.isNull().alias("is_first"), F.lead("at").over(in_order).isNull().alias("is_last"))


def _by_conversation(blocks: DataFrame, column: str, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to the blocks of each conversation, of which only a small ``column`` is taken along."""
    listed = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", column))).alias("blocks"))
    return map_rows(listed, function, schema)


def find_edits(turns: DataFrame, turns_a_block: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The numbered turns, their blocks, and the edits: conv_id, at, step, edit, place, new_role.

    Blocks have at most ``turns_a_block`` turns; any number gives the same edits.
    """
    checkpoint_dir(turns.sparkSession)
    numbered = _numbered(turns)
    if turns_a_block is None:
        longest = numbered.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        turns_a_block = max(LEAST_BLOCK, 1 << (int(longest**0.5).bit_length()))
    blocks = _blocks(_with_faults(numbered), turns_a_block).checkpoint()
    in_parts = blocks.where(~(F.col("is_first") & F.col("is_last")))
    prices = map_rows(in_parts, _price_of_passing, "conv_id long, at long, prices array<long>")
    after = _by_conversation(prices, "prices", _costs_between, "at long, after array<long>")
    walks = map_rows(blocks.join(after, "at", "left"), _possible_walks, "conv_id long, at long, letters array<string>, ends array<int>").checkpoint()
    entered = _by_conversation(walks.join(in_parts.select("at"), "at", "left_semi"), "ends", _entered_states, "at long, entered int")
    whole = walks.join(blocks.select("at", "roles"), "at").join(entered, "at", "left")
    edits = map_rows(whole, _edit_rows, "conv_id long, at long, step long, edit string, place long, new_role string")
    return numbered, blocks, edits


def _repaired(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    own = numbered.select("place", "turn", "role", "text")
    return edits.join(own, "place", "left").select(
        "conv_id",
        "at",
        "step",
        "edit",
        "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_conversations(turns: DataFrame, turns_a_block: int | None = None) -> DataFrame:
    """conv_id, at, step, edit, turn, role, text: the turns of each conversation with the cheapest edits applied.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by
    ``turn`` (null first), role and text. Order the result by ``at`` and
    ``step``. ``edit`` is K for a kept turn, R for one with a new role, and I
    for an inserted turn, whose text is empty and whose ``turn`` is null.
    Deleted turns are left out. Blank turns and those that repeat role and text
    of an earlier one are always deleted. A null role or text is empty. Rows
    without conv_id form one conversation; other columns are ignored.
    """
    numbered, _, edits = find_edits(turns, turns_a_block)
    return _repaired(numbered, edits.where("edit <> 'D'"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the turns of each conversation; batches come in order and are never kept."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_batch(done)
    if digest is not None:
        yield _digest_batch([(current, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def _block_report(block: dict) -> Iterator[dict]:
    letters, faults, roles = block["letters"], block["faults"], (block["before"] or "") + block["roles"]
    stay = (fault for letter, fault in zip(letters.replace("I", ""), faults) if letter != "D")
    prices = {"K": KEEP, "R": RENAME, "D": DELETE, "I": INSERT}
    yield {
        "conv_id": block["conv_id"],
        "at": block["at"],
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:])),
        "cost": sum(map(prices.get, letters)) + TRUNCATED * sum(fault == "t" for fault in stay),
        "letters": letters,
    }


def repair_report(turns: DataFrame, turns_a_block: int | None = None) -> DataFrame:
    """conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256 for each conversation.

    ``gaps`` counts the missing numbers between its first and last turn. Each
    turn counts for its first fault only. ``illegal`` counts neighbouring turns
    whose roles may not follow each other. ``cost`` is the price of the cheapest
    edits, ``audit`` their letters in order, with D for deleted turns. The digest
    covers ``role:text`` of the repaired turns, joined by line breaks.
    """
    numbered, blocks, edits = find_edits(turns, turns_a_block)
    edits = edits.checkpoint()
    letters = edits.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("step", "edit"))).alias("edits"))
    reported = map_rows(
        blocks.join(letters.select("at", F.concat_ws("", "edits.edit").alias("letters")), "at"),
        _block_report,
        "conv_id long, at long, blank long, duplicate long, truncated long, illegal long, cost long, letters string",
    )
    sums = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    parts = F.sort_array(F.collect_list(F.struct("at", "letters")))
    totals = reported.groupBy("conv_id").agg(*sums, parts.alias("parts"))
    turn = F.col("turn")
    gaps = numbered.groupBy("conv_id").agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.countDistinct(turn), F.lit(0)).alias("gaps"))
    rows = _repaired(numbered, edits.where("edit <> 'D'")).repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
    digests = rows.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    return (
        totals.join(gaps, same(totals, gaps))
        .join(digests, same(totals, digests), "left")
        .select(
            totals["conv_id"],
            "gaps",
            "blank",
            "duplicate",
            "truncated",
            "illegal",
            "cost",
            F.concat_ws("", "parts.letters").alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
