"""The prefix trie of a set of conversations, with totals over every subtree.

Conversations that begin with the same turns share a path from the root, so a
model needs to read the shared turns once only. A node is known by a hash of its
turns that is a running sum, which can be continued from one stretch of a
conversation to the next.

Subtree totals are rolled up in bands of depth. A node adds its own numbers to its
ancestors within its band only. The tops of the bands then form a smaller trie,
which is rolled up in the same way, and each top passes its completed total on to
the band above. So no node is copied more than ``BAND`` times, and a trie ``d``
deep takes about ``log(d) / log(BAND)`` rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialize, pick

BAND = 16  # depths in a band
STRETCH = 1000  # turn numbers of a conversation that are ordered in one task; also ids joined into one text


def numbered_turns(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Turns in order: ``conv_id, depth, role, text`` with ``depth`` counting from 1 in each conversation.

    Turns are ordered by number, nulls first; equal numbers by role and text. A null
    role or text counts as empty, repeated rows as turns of their own, and rows with a
    null conversation id are left out. A very long conversation is ordered in stretches.
    """
    rows = pick(turns, conv_id=conv_col, turn=turn_col, role=role_col, text=text_col).where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62))).alias("stretch"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("stretch")) - F.col("n")
    starts = rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("n")).select("conv_id", "stretch", earlier.alias("before"))
    own = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return rows.withColumn("own", own).join(starts, ["conv_id", "stretch"]).select(
        "conv_id", (F.col("before") + F.col("own")).alias("depth"), "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conversation and depth, from the root on: ``conv_id, depth, node, parent, bytes, ends``."""
    def part(*columns) -> Column:
        return F.xxhash64("depth", *columns).cast("decimal(20,0)")

    rows = turns.select("conv_id", "depth", part("role", "text").alias("h1"), part("text", "role", F.lit(1)).alias("h2"),
                        F.octet_length("text").cast("long").alias("bytes"))
    zero = F.lit(0).cast("decimal(20,0)")
    rows = materialize(rows.unionByName(conversations.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), zero.alias("h1"), zero.alias("h2"), F.lit(0).cast("long").alias("bytes"))),
        "turn-hashes")
    stretch = F.floor(F.col("depth") / STRETCH)
    rows = rows.withColumn("stretch", stretch)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max("last").over(Window.partitionBy("conv_id"))
    starts = rows.groupBy("conv_id", "stretch").agg(F.sum("h1").alias("s1"), F.sum("h2").alias("s2"), F.max("depth").alias("last")).select(
        "conv_id", "stretch", *[F.coalesce(F.sum(s).over(before), zero).alias(s) for s in ("s1", "s2")], last.alias("length"))
    running = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("*", F.sum("h1").over(running).alias("r1"), F.sum("h2").over(running).alias("r2")).join(starts, ["conv_id", "stretch"])

    def key(one: Column, two: Column) -> Column:
        one, two = one.cast("decimal(38,0)"), two.cast("decimal(38,0)")
        return F.struct(F.xxhash64(one, two).alias("a"), F.xxhash64(two, one, F.lit(1)).alias("b"))

    here = [F.col(f"s{i}") + F.col(f"r{i}") for i in (1, 2)]
    above = [total - F.col(f"h{i}") for i, total in enumerate(here, 1)]
    return sums.select("conv_id", "depth", key(*here).alias("node"), F.when(F.col("depth") > 0, key(*above)).alias("parent"),
                       "bytes", (F.col("depth") == F.col("length")).alias("ends"))


def subtree_totals(paths: DataFrame, own: DataFrame, names: list[str], band: int = BAND) -> DataFrame:
    """Sums of the ``own`` numbers of each node and all nodes below it: ``node, *names``.

    ``paths(conv_id, depth, node)`` has every conversation's nodes from depth 0 on
    without gaps; ``own`` has one row per node.
    """
    level = F.floor(F.col("depth") / band)
    # The top of a band also ends the band above, to which it passes its total.
    bands = F.when((F.col("depth") > 0) & (F.col("depth") % band == 0), F.array(level, level - 1)).otherwise(F.array(level))
    upwards = F.collect_list("node").over(Window.partitionBy("conv_id", "band").orderBy("depth"))
    chains = paths.select("conv_id", "depth", "node", F.explode(bands).alias("band"))
    chains = materialize(chains.select("node", "depth", (F.col("band") < level).alias("passes"), upwards.alias("chain"))
                         .groupBy("node", "passes").agg(F.first("chain").alias("chain"), F.first("depth").alias("depth")), "chains")
    sums = [F.sum(name).alias(name) for name in names]

    def add_to_chain(numbers: DataFrame, passes: bool) -> DataFrame:
        rows = chains.where(F.col("passes") == passes).join(numbers, "node")
        above = F.expr("slice(chain, 1, size(chain) - 1)") if passes else F.col("chain")
        return rows.select(F.explode(above).alias("node"), *names).groupBy("node").agg(*sums)

    within = add_to_chain(own, False)
    if chains.where("passes").isEmpty():
        return within
    within = materialize(within, "band-totals")
    tops = paths.where(F.col("depth") % band == 0).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), "node")
    top_totals = within.join(chains.where(f"not passes and depth % {band} = 0").select("node"), "node")
    completed = materialize(subtree_totals(tops, top_totals, names, band), "completed-totals")
    return within.unionByName(add_to_chain(completed, True)).groupBy("node").agg(*sums)


def _end_digests(paths: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of the ids of the conversations that end at a node, ascending, joined by commas.

    Ids are joined in stretches of ``STRETCH`` numbers. A task reads the stretches of a
    node in order and keeps nothing but the running digest.
    """
    ends = paths.where("ends").select("node.*", "conv_id", F.floor(F.col("conv_id") / STRETCH).alias("stretch"))
    texts = ends.groupBy("a", "b", "stretch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            done: list[tuple[int, int, str]] = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            yield _batch(done)
        if node is not None:
            yield _batch([(*node, running.hexdigest())])

    found = texts.repartition("a", "b").sortWithinPartitions("a", "b", "stretch").mapInArrow(digest, "a long, b long, digest string")
    return found.select(F.struct("a", "b").alias("node"), "digest")


def _batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "digest"), row)) for row in rows],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("digest", pa.string())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns(conv_id, depth, role, text)``, as ``numbered_turns`` gives them.

    A node is a distinct sequence of first turns, from the empty one on. Returns
    ``conv_id`` (the smallest conversation that starts with it), ``depth``,
    ``parent_conv_id``, ``n_convs`` (conversations that start with it), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (bytes of last turns that
    need no second reading, over its subtree) and ``ends_sha256`` (a digest of the ids of
    the conversations that end there).

    ``conversations(conv_id)`` adds conversations that may have no turns; they end at the
    root. Ids are whole numbers. Without any conversation the result is empty.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    paths = materialize(_paths(turns, ids.where("conv_id is not null").distinct()), "paths")
    nodes = materialize(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("bytes").alias("bytes")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted-nodes")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    totals = subtree_totals(paths.select("conv_id", "depth", "node"), own, ["n_leaves", "saved_tokens"])
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(_end_digests(paths), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
