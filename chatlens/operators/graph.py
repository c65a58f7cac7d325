"""Graph jobs: alias chains, reply threads, chat communities and reply PageRank.

All of them are iterative joins over DataFrames. Pointer doubling (each round
jumps twice as far as the last) resolves chains in O(log length) rounds.
Every round's state is checkpointed to the session's checkpoint folder, which
keeps the plan small and lets a lost executor recompute one round only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.sources.exports import distinct_aliases
from chatlens.sources.storage import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def alias_closure(aliases: DataFrame) -> DataFrame:
    """alias, resolved, hops, in_cycle: each alias followed to its final name.

    A walk ending at a name that is no alias resolves to it after ``hops``
    rows. A walk that revisits a name resolves to the smallest name (by code
    point) of the loop it runs into, with hops null and in_cycle true.
    """
    edges = distinct_aliases(aliases)
    n = edges.count()
    if n == 0:
        return edges.select(
            "alias",
            F.col("canonical").alias("resolved"),
            F.lit(None).cast("int").alias("hops"),
            F.lit(False).alias("in_cycle"),
        )
    names = edges.select(F.col("alias").alias("name"))
    # state: node, target after up to 2^k steps, hops taken, whether the
    # target is a final name, and the smallest name among the nodes passed.
    state = edges.join(names, edges["canonical"] == names["name"], "left").select(
        F.col("alias").alias("node"),
        F.col("canonical").alias("target"),
        F.lit(1).alias("hops"),
        F.col("name").isNull().alias("done"),
        F.col("alias").alias("low"),
    )
    state = _cut(state)
    for _ in range(max(1, math.ceil(math.log2(n + 1)))):
        nxt = state.select(
            F.col("node").alias("n_node"),
            F.col("target").alias("n_target"),
            F.col("hops").alias("n_hops"),
            F.col("done").alias("n_done"),
            F.col("low").alias("n_low"),
        )
        joined = state.join(nxt, (~state["done"]) & (state["target"] == nxt["n_node"]), "left")
        state = _cut(
            joined.select(
                "node",
                F.coalesce("n_target", "target").alias("target"),
                (F.col("hops") + F.coalesce("n_hops", F.lit(0))).alias("hops"),
                F.coalesce("n_done", "done").alias("done"),
                F.least("low", F.coalesce("n_low", "low")).alias("low"),
            )
        )
    # A walk still running has entered a loop; its target lies on the loop and
    # that target's window of passed names covers the whole loop.
    loop_low = state.select(F.col("node").alias("l_node"), F.col("low").alias("loop_low"))
    out = state.join(loop_low, (~state["done"]) & (state["target"] == loop_low["l_node"]), "left")
    return out.select(
        F.col("node").alias("alias"),
        F.when(F.col("done"), F.col("target")).otherwise(F.col("loop_low")).alias("resolved"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("done")).alias("in_cycle"),
    )


def resolve_transitively(raw_messages: DataFrame, closure: DataFrame) -> DataFrame:
    """Replace each raw sender by its resolved name where it is an alias."""
    lookup = closure.select(F.col("alias").alias("_alias"), "resolved")
    joined = raw_messages.join(lookup, raw_messages["sender"] == lookup["_alias"], "left")
    return joined.select(
        *[F.coalesce("resolved", "sender").alias("sender") if c == "sender" else F.col(c) for c in raw_messages.columns]
    )


def reply_thread_depth(feed: DataFrame) -> DataFrame:
    """event_id, chat_id, root, depth for each (de-duplicated) feed message.

    reply_to is followed while it names a captured message; a loop gives null
    root and depth. Rounds stop as soon as no walk is still running.
    """
    nodes = feed.select("event_id", "chat_id", "reply_to")
    ids = nodes.select(F.col("event_id").alias("p_id"))
    with_parent = nodes.join(ids, nodes["reply_to"] == ids["p_id"], "left").select(
        "event_id", "chat_id", F.col("p_id").alias("parent")
    )
    with_parent = _cut(with_parent)
    roots = with_parent.filter(F.col("parent").isNull()).select("event_id")
    # state: node, ancestor reached, links followed, whether that ancestor is a root
    state = with_parent.join(
        roots.select(F.col("event_id").alias("r_id")), F.col("parent") == F.col("r_id"), "left"
    ).select(
        "event_id",
        F.coalesce("parent", "event_id").alias("target"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
        (F.col("parent").isNull() | F.col("r_id").isNotNull()).alias("done"),
    )
    state = _cut(state)
    n = with_parent.count()
    for _ in range(max(1, math.ceil(math.log2(n + 1)))):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(
            F.col("event_id").alias("n_id"),
            F.col("target").alias("n_target"),
            F.col("depth").alias("n_depth"),
            F.col("done").alias("n_done"),
        )
        joined = state.join(nxt, (~state["done"]) & (state["target"] == nxt["n_id"]), "left")
        state = _cut(
            joined.select(
                "event_id",
                F.coalesce("n_target", "target").alias("target"),
                (F.col("depth") + F.coalesce("n_depth", F.lit(0))).alias("depth"),
                F.coalesce("n_done", "done").alias("done"),
            )
        )
    return state.join(with_parent.select("event_id", "chat_id"), "event_id").select(
        "event_id",
        "chat_id",
        F.when(F.col("done"), F.col("target")).alias("root"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )


def chat_sender_components(messages: DataFrame) -> DataFrame:
    """chat_id, component (smallest chat_id of its component), n_chats.

    Chats and senders form a bipartite graph; the smallest chat id spreads
    along its edges, one chat-sender-chat hop per round, until nothing changes.
    """
    edges = _cut(messages.select("chat_id", "sender").distinct())
    labels = _cut(edges.select("chat_id").distinct().select("chat_id", F.col("chat_id").alias("label")))
    while True:
        sender_label = edges.join(labels, "chat_id").groupBy("sender").agg(F.min("label").alias("s_label"))
        proposed = edges.join(sender_label, "sender").groupBy("chat_id").agg(F.min("s_label").alias("new_label"))
        updated = labels.join(proposed, "chat_id", "left").select(
            "chat_id",
            F.least("label", F.coalesce("new_label", "label")).alias("label"),
            (F.coalesce("new_label", "label") < F.col("label")).alias("changed"),
        )
        updated = _cut(updated)
        if updated.filter("changed").limit(1).count() == 0:
            labels = updated.select("chat_id", "label")
            break
        labels = _cut(updated.select("chat_id", "label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_chats"))
    return labels.join(sizes, "label").select(
        "chat_id", F.col("label").alias("component"), F.col("n_chats").cast("long").alias("n_chats")
    )


ROUNDS_PER_CHECKPOINT = 10


def reply_edges(pairs: DataFrame) -> DataFrame:
    """from_sender, to_sender, n_replies, n_chats, share: the weighted reply graph.

    ``pairs`` holds reply counts per chat (chat_id, from_sender, to_sender,
    n_replies). Edges pool the chats; ``share`` is the edge's part of all
    replies its from_sender wrote, the step probability a walk on the graph
    uses. The per-sender total is a window over the edges (one row per pair
    of senders), not over messages.
    """
    edges = pairs.groupBy("from_sender", "to_sender").agg(
        F.sum("n_replies").cast("long").alias("n_replies"),
        F.count(F.lit(1)).cast("long").alias("n_chats"),
    )
    total = F.sum("n_replies").over(Window.partitionBy("from_sender"))
    return edges.withColumn("share", F.col("n_replies") / total)


def reply_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 100000) -> DataFrame:
    """sender, score: PageRank over weighted reply edges (from_sender -> to_sender).

    Nodes without outgoing weight spread their score evenly over all nodes.
    With an even teleport and even spreading of dangling score, the ranks are
    proportional to the fixed point of y = (1 - d) / N + d * P^T y, which needs
    no global sum per round; the scores are y divided by its total. Rounds are
    checkpointed every ``ROUNDS_PER_CHECKPOINT`` rounds, where the change of the
    normalised scores is measured, until it is below ``tol`` in total.
    """
    w = _cut(reply_edges(edges))  # read for the links and twice for the nodes
    links = _cut(w.select(F.col("from_sender").alias("src"), F.col("to_sender").alias("dst"), F.col("share").alias("p")))
    nodes = _cut(
        w.select(F.col("from_sender").alias("node")).union(w.select(F.col("to_sender").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("sender"), F.lit(0.0).alias("score"))
    teleport = F.lit((1 - damping) / n)

    def step(y: DataFrame) -> DataFrame:
        contrib = (
            links.join(y.select(F.col("node").alias("src"), "y"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("y") * F.col("p")).alias("c"))
        )
        return nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", (teleport + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("y")
        )

    y = _cut(nodes.select("node", F.lit(1.0 / n).alias("y")))
    prev_total = 1.0
    rounds = 0
    while rounds < max_rounds:
        for _ in range(ROUNDS_PER_CHECKPOINT - 1):
            y = step(y)
        last = y
        y = step(last)
        rounds += ROUNDS_PER_CHECKPOINT
        both = _cut(
            y.join(last.select("node", F.col("y").alias("y_last")), "node").select("node", "y", "y_last")
        )
        totals = both.agg(F.sum("y").alias("t"), F.sum("y_last").alias("t_last")).first()
        change = both.agg(
            F.sum(F.abs(F.col("y") / F.lit(totals["t"]) - F.col("y_last") / F.lit(totals["t_last"]))).alias("d")
        ).first()["d"]
        y = both.select("node", "y")
        prev_total = totals["t"]
        if change < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {rounds} rounds")
    return y.select(F.col("node").alias("sender"), (F.col("y") / F.lit(prev_total)).alias("score"))
