"""The prefix trie of conversations, by digests of fixed-length blocks of turns.

A node of the trie is a distinct sequence of first turns, and its members are
the conversations that begin with it. Comparing conversations turn by turn would
handle every shared turn once per conversation. Here each conversation is cut
into blocks of a few turns, and conversations are first grouped by the digests
of their successive blocks. A group is then represented by one conversation.
Only in blocks where groups with a common past part ways are single turns
compared, to find where exactly they part.

Digests are the exclusive or of one 128-bit hash per turn, which covers its
place, role and text. So they combine in any order, and no step needs a whole
conversation or more than one text at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import persisted

#: Turns in a block.
BLOCK_TURNS = 8

#: The two halves of a digest.
DIGEST = ["high", "low"]


def _xor(a: str, b: str) -> list[Column]:
    return [F.col(f"{a}{h}").bitwiseXOR(F.col(f"{b}{h}")).alias(h) for h in DIGEST]


def numbered_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, chars, high, low`` of every turn, without texts, and of the start (depth 0) of each conversation."""
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    narrow = said.select(
        "conv_id", "turn", F.length("text").cast("long").alias("chars"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit("second half"), "role", "text").alias("b"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = narrow.withColumn("depth", F.row_number().over(order))
    rows = placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "a").alias("high"), F.xxhash64("depth", "b").alias("low"))
    starts = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id IS NOT NULL").distinct()
    zero = F.lit(0).cast("long")
    return rows.where("conv_id IS NOT NULL").unionByName(
        starts.select("conv_id", F.lit(0).alias("depth"), zero.alias("chars"), zero.alias("high"), zero.alias("low"))
    )


def _chained_blocks(rows: DataFrame) -> DataFrame:
    """One row per conversation and block: its last depth, and the digests of all turns before it and up to its end."""
    own = rows.groupBy("conv_id", "block").agg(F.max("depth").alias("last"), *[F.bit_xor(h).alias(f"own_{h}") for h in DIGEST])
    past = Window.partitionBy("conv_id").orderBy("block")
    ends = own.select("conv_id", "block", "last", *[f"own_{h}" for h in DIGEST], *[F.bit_xor(f"own_{h}").over(past).alias(f"end_{h}") for h in DIGEST])
    before = [F.col(f"end_{h}").bitwiseXOR(F.col(f"own_{h}")).alias(f"before_{h}") for h in DIGEST]
    return ends.select("conv_id", "block", "last", *before, *[f"end_{h}" for h in DIGEST])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns of a
    conversation come in the order of ``turn``, NULL first. ``conversations``
    may name more conversations, which have no turns.

    Nodes: ``conv_id`` (the smallest member) and ``depth`` identify a node;
    ``parent_conv_id`` is NULL for the root (depth 0); ``n_convs`` counts its
    members and ``n_children`` its children; ``n_leaves`` and ``saved_chars``
    are over its subtree, itself included: nodes without children, and the
    characters of turns that sharing them saves, as each member but one would
    repeat them. Ends: ``member_id`` with the ``conv_id`` and ``depth`` of the
    node that holds all its turns and no more.

    A NULL role or text counts as empty. Turns with the same number keep a fixed
    order of their own, repeated turns count as often as they occur, and rows
    without a ``conv_id`` are left out. Without conversations there are no nodes.
    Other columns are ignored.
    """
    rows = numbered_turns(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    rows = persisted(rows.withColumn("block", F.expr(f"CAST(ceil(depth / {block_turns}) AS INT)")), "turn-digests")
    blocks = persisted(_chained_blocks(rows), "block-digests")
    past, end = [f"before_{h}" for h in DIGEST], [f"end_{h}" for h in DIGEST]

    # Conversations that agree up to the end of a block are one group from here on.
    groups = blocks.groupBy("block", "last", *past, *end).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    siblings = groups.groupBy("block", *past).agg(F.count("*").alias("siblings"))
    groups = persisted(groups.join(siblings, ["block", *past]).select("conv_id", "block", "n_convs", "siblings"), "block-groups")

    # The turns of the conversations that represent a group, each with the digest of all turns up to it.
    chosen = rows.join(groups.select("conv_id").distinct(), "conv_id", "left_semi").join(blocks.select("conv_id", "block", *past), ["conv_id", "block"])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    here = [F.bit_xor(h).over(so_far).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in DIGEST]
    paths = persisted(chosen.select("conv_id", "block", "depth", "chars", *here).join(groups, ["conv_id", "block"], "left"), "turn-paths")

    # In a block without siblings every turn is a node; elsewhere equal beginnings of the groups are put together.
    grouped = paths.where("n_convs IS NOT NULL")
    columns = ["depth", *DIGEST, "conv_id", "n_convs", "chars"]
    parted = grouped.where("siblings > 1").groupBy("depth", *DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("chars").alias("chars")
    )
    nodes = persisted(grouped.where("siblings = 1").select(*columns).unionByName(parted.select(*columns)), "trie-nodes")

    places = persisted(
        paths.select("conv_id", "block", "depth", *DIGEST).join(
            nodes.select("depth", *DIGEST, F.col("conv_id").alias("node"), "n_convs", "chars"), ["depth", *DIGEST]
        ).drop(*DIGEST),
        "trie-places",
    )
    above = places.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    linked = nodes.join(above, ["conv_id", "depth"], "left")
    children = linked.where("parent_conv_id IS NOT NULL").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    linked = persisted(linked.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), "trie-links")
    found = linked.join(_subtrees(places, linked), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"
    )
    return found, _ends(blocks, nodes)


def _subtrees(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_chars`` of every node's subtree.

    Each node belongs to its smallest member. A subtree's nodes are then found
    once each, on the remaining turns of the conversations that pass its top.
    """
    leaf = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"))
    own = F.col("node") == F.col("conv_id")
    worth = places.join(leaf, ["conv_id", "depth"], "left").select(
        "conv_id", "block", "depth", "node",
        F.when(own, F.col("leaf")).otherwise(0).alias("leaves"), F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0).alias("saved"),
    )
    # What follows a turn: the rest of its block, then all later blocks.
    sums = ["leaves", "saved"]
    totals = worth.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in sums])
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    after = totals.select("conv_id", "block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in sums])
    onwards = worth.join(after, ["conv_id", "block"]).select(
        "node", "depth", *[(F.sum(c).over(rest) + F.col(f"later_{c}")).alias(c) for c in sums]
    )
    return onwards.groupBy(F.col("node").alias("conv_id"), "depth").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars"))


def _ends(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """The node at which each conversation ends: that of its last block's end."""
    last = blocks.groupBy("conv_id").agg(F.max(F.struct("last", *[f"end_{h}" for h in DIGEST])).alias("e"))
    ended = last.select(F.col("conv_id").alias("member_id"), F.col("e.last").alias("depth"), *[F.col(f"e.end_{h}").alias(h) for h in DIGEST])
    return ended.join(nodes.select("depth", *DIGEST, "conv_id"), ["depth", *DIGEST]).select("conv_id", "depth", "member_id")


def ends_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: a digest of the ids that end at each node, in numerical order with commas between.

    A digest of a list is taken from its start to its end, so a node's ids pass
    through one task, in sorted order and without being held there together.
    """
    import hashlib

    import pandas as pd

    def digest(batches):
        node, state = None, None
        for batch in batches:
            out = []
            for key, part in batch.groupby(["conv_id", "depth"], sort=False):
                ids = ",".join(map(str, part["member_id"]))
                if key == node:
                    state.update(f",{ids}".encode())
                else:
                    if node is not None:
                        out.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=["conv_id", "depth", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    key = ends.schema["conv_id"].dataType.simpleString()
    dealt = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member_id")
    return dealt.mapInPandas(digest, f"conv_id {key}, depth int, ends_sha256 string")
