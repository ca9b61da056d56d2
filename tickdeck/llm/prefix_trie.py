"""Trie of shared conversation openings, with totals over every subtree.

A node stands for a distinct sequence of first turns. Serving or training on
conversations that share their opening can reuse the work done for it; the
totals say how many conversations, endings and repeated words lie below a node.

Totals go up the trie by bands of depth. Within a band every node is sent to its
ancestors in that band at once, and the totals that reach a band's last level
from below are complete before that band is worked on. A trie of depth d with bands
of height h thus takes d / h rounds and copies a node at most h times; deep tries get higher bands.

Long conversations are numbered and hashed in segments, so that none of
them has to pass through one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdeck.llm.storage import saved

BAND_HEIGHT = 8
# Turns whose numbers fall into one range of this width are numbered together.
SEGMENT_TURNS = 4096
# Conversation ids in one range of this width are joined to one text before hashing.
IDS_PER_PART = 4096
NODE = ["node_a", "node_b"]  # two independent hashes of all turns up to the node; the root has 0 and 0


def _hash(seed: int, *columns) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, place`` (from 1), two hashes of the place and turn, and the turn's ``words``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", _hash(1, role, text).alias("a"), _hash(2, role, text).alias("b"),
        F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long").alias("words"),
        F.floor(F.col("turn") / SEGMENT_TURNS).alias("segment"))
    before = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("segment")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy("conv_id", "segment").count()
             .select("conv_id", F.col("segment").alias("own"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    order = Window.partitionBy("conv_id", "segment").orderBy(F.asc_nulls_first("turn"), "a", "b")
    rows = rows.withColumn("place", F.row_number().over(order))
    same = (rows["conv_id"] == sizes["conv_id"]) & rows["segment"].eqNullSafe(sizes["own"])
    place = (F.col("place") + F.col("earlier")).alias("place")
    return (rows.join(sizes, same).select(rows["conv_id"], place, "a", "b", "words")
            .select("conv_id", "place", _hash(3, "place", "a", "b").alias("a"), _hash(4, "place", "a", "b").alias("b"), "words"))


def _openings(turns: DataFrame, height: int) -> DataFrame:
    """Every opening of every conversation: ``conv_id, depth``, its node, the ``words`` of its last turn and its
    ancestors' nodes within the band, from the top down."""
    rows = turns.withColumn("band", F.floor((F.col("place") - 1) / height))
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    upper = rows.groupBy("conv_id", "band").agg(F.bit_xor("a").alias("band_a"), F.bit_xor("b").alias("band_b")).select(
        "conv_id", "band", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("band_a", "band_b")])
    so_far = Window.partitionBy("conv_id", "band").orderBy("place")
    node = {f"node_{c}": F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"band_{c}")) for c in "ab"}
    rows = rows.join(upper, ["conv_id", "band"]).withColumns(node)
    parent = F.struct(*[F.col(f"node_{c}").bitwiseXOR(F.col(c)).alias(f"node_{c}") for c in "ab"])
    return rows.select("conv_id", F.col("place").cast("long").alias("depth"), "band", *NODE, "words",
                       F.collect_list(parent).over(so_far).alias("above"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the node where each conversation ends (``conv_id`` and its node).

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, null first, and a null role or
    text counts as empty. Turns with equal numbers are put in an order that depends only on their content. Further
    ``conversations`` (``conv_id``) may have no turns at all; they end at the root. A null ``conv_id`` is ignored,
    and so are other columns. Without any conversation there are no nodes.

    A node has ``conv_id`` (the smallest id that passes it), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that pass it), ``n_children``, ``n_leaves`` (childless nodes in its subtree) and ``saved_tokens`` (words
    that a shared opening saves in its subtree: each node's last turn, once for each conversation but the first).
    """
    turns = turns.where("conv_id IS NOT NULL")
    numbered = saved(_numbered(turns), "turns")
    deepest = numbered.agg(F.max("place")).first()[0] or 0
    height = height or max(BAND_HEIGHT, math.isqrt(deepest))
    openings = saved(_openings(numbered, height), "openings")

    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id").where("conv_id IS NOT NULL"))
    last = openings.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = openings.select("conv_id", "depth", *NODE).join(last, ["conv_id", "depth"]).drop("depth")
    ends = everyone.distinct().join(ends, "conv_id", "left").select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in NODE])
    ends = saved(ends, "ends")

    nodes = openings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("band").alias("band"), F.count("*").alias("n_convs"),
        F.first("words").alias("words"), F.first("above").alias("above"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in NODE], "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(-1).cast("long").alias("band"),
        "n_convs", F.lit(0).cast("long").alias("words"), F.lit(None).cast(openings.schema["above"].dataType).alias("above"))
    nodes = saved(nodes.unionByName(root), "nodes")
    parent = F.element_at("above", -1)
    children = nodes.where("band >= 0").groupBy(*[parent[c].alias(c) for c in NODE]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("words")})
    nodes = saved(nodes, "nodes")

    from_below = None
    received = []
    for band in reversed(range(-(-deepest // height))):
        own = nodes.where(F.col("band") == band).select(*NODE, "leaves", "saved", "above")
        if from_below is not None:
            own = own.join(from_below, NODE, "left").select(
                *NODE, *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in ("leaves", "saved")], "above")
        sent = own.select(F.explode("above").alias("to"), "leaves", "saved")
        from_below = saved(sent.groupBy("to.node_a", "to.node_b").agg(
            F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below")), "totals")
        received.append(from_below)
    for below in received[1:]:
        received[0] = received[0].union(below)
    if received:
        nodes = nodes.join(received[0], NODE, "left")
    else:
        nodes = nodes.withColumns({"leaves_below": F.lit(0), "saved_below": F.lit(0)})
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumns({f"parent_{c}": parent[c] for c in NODE}).join(parents, [f"parent_{c}" for c in NODE], "left")
    total = {"n_leaves": F.col("leaves") + F.coalesce("leaves_below", F.lit(0)),
             "saved_tokens": F.col("saved") + F.coalesce("saved_below", F.lit(0))}
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *[c.alias(n) for n, c in total.items()], *NODE), ends


def with_ends_digest(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``: SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Two runs agree on a node if its digests do. Ids are joined by ranges first, so a node where very many
    conversations end is hashed from few rows, one after another.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**dict(zip(NODE, key)), "ends_sha256": h.hexdigest()} for key, h in done],
                                              pa.schema([(NODE[0], pa.int64()), (NODE[1], pa.int64()), ("ends_sha256", pa.string())]))

        key, running = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if (a, b) != key:
                    if running:
                        done.append((key, running))
                    key, running = (a, b), hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
            yield result(done)
        if running:
            yield result([(key, running)])

    digests = (parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
               .mapInArrow(digest, "node_a long, node_b long, ends_sha256 string"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(digests, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
