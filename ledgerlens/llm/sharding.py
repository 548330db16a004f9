"""Cutting a corpus into shards of near-equal size that keep equal texts together.

Texts are ordered by hash, in a fixed number of atomic groups. The smallest
capacity with which the groups, filled in order, need no more than the wanted
number of shards is found by binary search; the shards are cut at that capacity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import free_name, materialize, pick

GROUPS = 1 << 16  # atomic groups, the most rows that the search for the cuts handles
PIECE_ROWS = 100_000  # rows of a group that are numbered in one task, about


def _fill(groups: Column, capacity: Column) -> Column:
    """First group of each shard when groups are filled in order up to ``capacity`` bytes.

    A group larger than the capacity gets a shard to itself.
    """
    def add(state: Column, group: Column) -> Column:
        full = (state["load"] > 0) & (state["load"] + group["bytes"] > capacity)
        return F.struct(F.when(full, group["bytes"]).otherwise(state["load"] + group["bytes"]).alias("load"),
                        F.when(full, F.concat(state["starts"], F.array(group["bucket"])))
                        .otherwise(state["starts"]).alias("starts"))

    return F.aggregate(groups, F.struct(F.lit(0).cast("long").alias("load"), F.array(F.lit(0)).alias("starts")),
                       add, lambda state: state["starts"])


def _cut_evenly(groups: Column, capacity: Column, total: Column, shards: int) -> Column:
    """First group of each shard, none above ``capacity``, as even as that allows.

    A shard is closed at its fair share of what is left, unless the rest would
    then not fit into the remaining shards, or sooner if it is full. Filling the
    groups from the end tells where the rest of a given number of shards begins.
    """
    def add(state: Column, group: Column) -> Column:
        load, used = state["load"], F.size(state["starts"])
        share = (total - state["before"]) / (shards - used + 1)
        fits = group["bucket"] > F.coalesce(F.get(state["ends"], shards - used), F.lit(-1))
        close = (load > 0) & ((load + group["bytes"] > capacity)
                              | ((used < shards) & (load + group["bytes"] / 2 > share) & fits))
        return F.struct(
            F.when(close, group["bytes"]).otherwise(load + group["bytes"]).alias("load"),
            F.when(close, state["before"] + load).otherwise(state["before"]).alias("before"),
            F.when(close, F.concat(state["starts"], F.array(group["bucket"]))).otherwise(state["starts"]).alias("starts"),
            state["ends"].alias("ends"))

    none = F.lit(0).cast("long")
    start = F.struct(none.alias("load"), none.alias("before"), F.array(F.lit(0)).alias("starts"),
                     _fill(F.reverse(groups), capacity).alias("ends"))
    return F.aggregate(groups, start, add, lambda state: state["starts"])


def smallest_cuts(groups: DataFrame, shards: int) -> DataFrame:
    """One row ``starts``: the first groups of at most ``shards`` shards of least possible capacity.

    ``groups(bucket, bytes)`` has one row per atomic group, ``GROUPS`` at most.
    The capacity lies between the mean load and that plus the largest group;
    each step of the search fills the groups once, greedily.
    """
    ordered = materialize(groups.agg(F.sort_array(F.collect_list(F.struct("bucket", "bytes"))).alias("groups")), "ordered")
    total, largest = groups.agg(F.sum("bytes"), F.max("bytes")).first()
    low = (total or 0) // shards
    high = low + (largest or 0) + 1
    while low < high:
        middle = (low + high) // 2
        used = ordered.select(F.size(_fill(F.col("groups"), F.lit(middle)))).first()[0]
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return ordered.select(_cut_evenly(F.col("groups"), F.lit(high), F.lit(total or 0), shards).alias("starts"))


def assign_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                  row_bytes: int = 16) -> DataFrame:
    """Place every document: ``id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``; shards hold nearly
    equal sizes, from 0 to ``shards - 1``. Documents with equal texts share a
    shard, so one text whose copies exceed a fair share makes a larger shard and
    the others stay even. ``slot`` counts a shard's documents from 0 without gaps.

    A null text has no bytes and no checksum; null texts are kept together.
    Repeated rows get a slot each, in any order. Other columns are not read, and
    an empty table gives an empty result.
    """
    text = F.col("text").cast("binary")
    rows = materialize(pick(docs, id=id_col, text=text_col).select(
        "id", (F.coalesce(F.octet_length("text"), F.lit(0)) + row_bytes).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64("text"), F.lit(GROUPS)).cast("int").alias("bucket")), "sizes")
    groups = materialize(rows.groupBy("bucket").agg(
        F.sum("size").alias("bytes"), F.ceil(F.count("*") / PIECE_ROWS).alias("pieces")), "groups")
    cuts = materialize(smallest_cuts(groups.select("bucket", "bytes"), shards), "cuts")
    located = materialize(groups.crossJoin(F.broadcast(cuts)).select(
        "bucket", "pieces", (F.size(F.filter("starts", lambda first: first <= F.col("bucket"))) - 1).alias("shard")),
        "located")
    placed = rows.join(located, "bucket").withColumn("piece", F.pmod(F.xxhash64("id", "size"), F.col("pieces")))
    counts = placed.groupBy("shard", "bucket", "piece").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket", "piece")) - F.col("n")
    offsets = materialize(counts.select("bucket", "piece", first.alias("first")), "offsets")
    number = F.row_number().over(Window.partitionBy("bucket", "piece").orderBy("id")) - 1
    return (placed.withColumn("number", number).join(offsets, ["bucket", "piece"])
            .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, *, id_col: str = "doc_id") -> None:
    """Write the documents below ``path``, one folder per shard, sorted by slot within each file.

    ``placed`` comes from ``assign_shards``; ids must be unique and not null.
    Large shards are written by several tasks.
    """
    shard, slot = free_name(docs, "shard"), free_name(docs, "slot")
    places = placed.select(F.col("id").alias(id_col), F.col("shard").alias(shard), F.col("slot").alias(slot))
    (docs.join(places, id_col).repartitionByRange(shard, slot).sortWithinPartitions(shard, slot)
     .write.partitionBy(shard).parquet(path))
