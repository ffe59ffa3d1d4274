"""The tree of common conversation starts, built from whole conversations.

Conversations that branch off each other share their first turns. A node of
the tree is a distinct sequence of first turns, and every conversation that
starts with it is a member.

Identical conversations are first collapsed into one sequence, with their
number as its weight and a list of the conversations that end there. Only one
conversation stands for each sequence from then on. Sequences that are proper
prefixes of others are found by an anti join; the rest are the leaves. Every
figure of a node is a sum over the weighted sequences that pass through it, so
it is combined before the shuffle, and a start that a third of all
conversations share costs no more than any other.

What a subtree holds once, each distinct turn, is a sum over sequences too: a
node belongs to the member with the smallest id, so each sequence owns its
path from some depth on, and the owned parts cover every node once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

_NODE = ["k1", "k2", "depth"]
_LIST_IDS = 100_000


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn, without its text: the 128-bit hash of the turns up to
    it and before it, and the characters before and in it."""
    turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clean = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = clean.withColumn("depth", F.row_number().over(turn).cast("long"))
    # The position is part of each hash, so their XOR tells sequences apart.
    hashed = placed.withColumns({
        "chars": F.length("text").cast("long"),
        "h1": F.xxhash64(F.lit(1), "depth", "role", "text"),
        "h2": F.xxhash64(F.lit(2), "text", "depth", "role"),
    })
    summed = hashed.withColumns({
        "k1": F.bit_xor("h1").over(so_far),
        "k2": F.bit_xor("h2").over(so_far),
        "up_to": F.sum("chars").over(so_far),
    })
    parent = [F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("p2")]
    return summed.select("conv_id", "depth", "k1", "k2", *parent, (F.col("up_to") - F.col("chars")).alias("before"), "up_to")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn`` (the order; NULL comes first, ties are
    ordered by role and text), ``role`` and ``text``, where NULL counts as
    empty. Rows without a ``conv_id`` belong to no conversation and are left
    out; repeated rows are repeated turns. ``conversations`` may list the ids
    of all conversations, for those without turns. Other columns are not read.
    Without any conversation there is no node.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its
    number of turns: it stands for that conversation's first turns. The root
    has depth 0. ``parent_conv_id`` names the parent (NULL for the root),
    ``n_convs`` counts members, ``n_children`` the nodes below it and
    ``n_leaves`` the childless nodes in its subtree, itself included.
    ``saved_chars`` is the text that need not be stored or computed again if
    the turns of the subtree are shared: for each of its nodes, the characters
    of the last turn times the members after the first.

    The second table has a row per conversation: ``member``, and ``conv_id``
    and ``depth`` of its end.
    """
    steps = stored(_prefixes(turns))
    whole = steps.groupBy("conv_id").agg(F.max_by(F.struct("k1", "k2", "up_to"), "depth").alias("last"), F.max("depth").alias("depth"))
    ends = whole.select("conv_id", "last.k1", "last.k2", "depth", F.col("last.up_to").alias("total"))
    if conversations is not None:
        idle = conversations.select("conv_id").dropna().distinct().join(steps.select("conv_id").distinct(), "conv_id", "left_anti")
        ends = ends.union(idle.selectExpr("conv_id", "0L", "0L", "0L", "0L"))
    ends = stored(ends)

    sequences = ends.groupBy(*_NODE, "total").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = stored(sequences)
    paths = steps.join(sequences.select("conv_id"), "conv_id", "left_semi")
    top = sequences.selectExpr("conv_id", "0L depth", "0L k1", "0L k2", "cast(null as long) p1", "cast(null as long) p2", "0L before", "0L up_to")
    paths = stored(paths.union(top))

    longer = paths.join(sequences.selectExpr("conv_id", "depth as length"), "conv_id").where("depth < length")
    leaves = sequences.join(longer.select(*_NODE).distinct(), _NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owners = paths.groupBy(*_NODE, "p1", "p2").agg(F.min("conv_id").alias("conv_id"), F.min("before").alias("before"))
    owners = stored(owners)
    owned = owners.groupBy("conv_id").agg(F.min("depth").alias("own_depth"), F.min("before").alias("own_before"))

    known = sequences.selectExpr("conv_id", "depth as length", "total", "weight").join(leaves, "conv_id", "left").join(owned, "conv_id", "left")
    on_path = paths.select("conv_id", *_NODE, "before").join(known, "conv_id")
    # A sequence that owns nothing has no own depth, and adds no distinct turns.
    once = F.col("total") - F.greatest("before", F.coalesce("own_before", "total"))
    figures = on_path.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if((F.col("own_depth") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - once).alias("saved_chars"),
    )
    # Below its first own node a sequence owns the parents as well; only the
    # first ones have to look theirs up.
    first = owners.join(owned.selectExpr("conv_id", "own_depth as depth"), ["conv_id", "depth"])
    above = owners.selectExpr("k1 as p1", "k2 as p2", "depth + 1 as depth", "conv_id as above")
    entries = first.join(above, ["p1", "p2", "depth"]).select("conv_id", "depth", "above")
    parent = F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id")
    nodes = figures.join(entries, ["conv_id", "depth"], "left")
    nodes = nodes.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_chars")
    named = sequences.select(*_NODE).join(owners.select(*_NODE, "conv_id"), _NODE)
    return nodes, ends.select(F.col("conv_id").alias("member"), *_NODE).join(named, _NODE).select("member", "conv_id", "depth")


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined, ascending ids that end at each node.

    ``ends`` is the second table of ``prefix_tree``, with whole numbers as
    ids. A node's list is built in pieces of bounded id ranges, and the pieces
    are hashed one after the other, so a list of any length fits.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id, depth) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest())))], schema)

    piece = F.floor(F.col("member") / _LIST_IDS).alias("piece")
    pieces = ends.groupBy("conv_id", "depth", piece).agg(F.array_join(F.array_sort(F.collect_list("member")), ",").alias("ids"))
    ordered = pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
