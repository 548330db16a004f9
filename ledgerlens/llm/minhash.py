"""Near-duplicate documents by word shingles: tensored min-hash banding with exact checks.

Two small collections of min-hash bands are computed per document. A table key
joins one band of the first collection with one of the second, so ``m`` bands
on each side give ``m * m`` tables for the price of ``2 * m`` bands. Documents
that meet in a table are compared on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import materialize, pick
from ledgerlens.llm.text_hash import U64, mix, shingle_sets, text_chunks, word_hashes

BAND_HASHES = 3  # min-hashes in a band; a table key holds two bands
MISSED = 0.001  # highest chance that a pair exactly at the threshold meets in no table
GROUP_ROWS = 2000  # documents compared in one task at a time


def band_count(threshold: float) -> int:
    """Bands per collection that leave a pair at ``threshold`` unmet with chance ``MISSED`` at most.

    A pair meets in a table when at least one band agrees on each side.
    """
    miss = 1 - threshold ** BAND_HASHES
    return max(1, math.ceil(math.log(1 - math.sqrt(1 - MISSED)) / math.log(miss))) if miss > 0 else 1


def sketch(shingles: np.ndarray, bounds: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: a 128-bit fingerprint of its shingle set, and ``2 * bands`` band hashes."""
    rows = np.flatnonzero(np.diff(bounds))
    prints = np.zeros((len(bounds) - 1, 2), dtype=U64)
    keys = np.zeros((len(bounds) - 1, 2 * bands), dtype=U64)
    if len(rows):
        starts = bounds[rows]
        prints[rows, 0] = np.add.reduceat(shingles, starts)
        prints[rows, 1] = np.add.reduceat(mix(shingles + U64(1)), starts)
        factors = np.random.default_rng(7).integers(1, 2**63, (2 * bands, BAND_HASHES), dtype=U64) * U64(2) + U64(1)
        for band in range(2 * bands):
            value = np.zeros(len(rows), dtype=U64)
            for factor in factors[band]:
                value = mix(value + np.minimum.reduceat(shingles * factor, starts))
            keys[rows, band] = value
    return prints, keys


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _sketches(docs: DataFrame, words: int, bands: int) -> DataFrame:
    schema = T.StructType([docs.schema["id"], docs.schema["text_key"], T.StructField("n", T.LongType()),
                           T.StructField("p1", T.LongType()), T.StructField("p2", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_chunks(batch.column("text")):
                shingles, at = shingle_sets(*word_hashes(data, bounds), words)
                prints, keys = sketch(shingles, at, bands)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, 2 * bands, dtype=np.int32)), pa.array(_signed(keys.ravel())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[first:last], batch.column("text_key")[first:last],
                     pa.array(np.diff(at).astype(np.int64)), pa.array(_signed(prints[:, 0])),
                     pa.array(_signed(prints[:, 1])), lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def _meetings(classes: DataFrame, bands: int) -> DataFrame:
    """Groups of documents that meet in tables: ``pivot, id``, each document once a group.

    All tables whose smallest member is the same document form one group, so any
    two documents that share a table share a group. Only bands that another
    document has as well can be part of a shared key; the others are left out
    before keys are formed.
    """
    single = classes.select("id", F.posexplode("bands").alias("band", "value"))
    common = materialize(single.groupBy("band", "value").agg(F.count("*").alias("k")).where("k > 1").drop("k"),
                         "common-bands")
    sides = (single.join(common, ["band", "value"]).groupBy("id")
             .agg(F.collect_list(F.when(F.col("band") < bands, F.struct("band", "value"))).alias("left"),
                  F.collect_list(F.when(F.col("band") >= bands, F.struct("band", "value"))).alias("right")))
    keys = materialize(sides.select("id", F.explode("left").alias("x"), "right")
                       .select("id", "x", F.explode("right").alias("y"))
                       .select("id", F.xxhash64("x", "y").alias("key")), "table-keys")
    pivots = materialize(keys.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("k"))
                         .where("k > 1").drop("k"), "pivots")
    return keys.join(pivots, "key").select("pivot", "id").distinct()


def linked_sets(values: np.ndarray, bounds: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Component number of each set under links of Jaccard similarity ``threshold`` or more.

    ``values[bounds[i]:bounds[i + 1]]`` is set ``i``. Grows one component at a
    time and compares its members with the sets not yet reached only, exactly.
    """
    _, tokens = np.unique(values, return_inverse=True)
    sizes = np.diff(bounds)
    component = np.full(len(sizes), -1)
    mark = np.zeros(int(tokens.max()) + 1 if len(tokens) else 1, dtype=np.int64)
    rest, rest_tokens = np.arange(len(sizes)), tokens
    for seed in range(len(sizes)):
        if component[seed] >= 0:
            continue
        component[seed], queue = seed, [seed]
        while queue:
            one = queue.pop()
            open_rows = component[rest] < 0
            if not open_rows.all():
                rest_tokens = rest_tokens[np.repeat(open_rows, sizes[rest])]
                rest = rest[open_rows]
            if not len(rest):
                break
            own = tokens[bounds[one]:bounds[one + 1]]
            mark[own] = 1
            starts = np.concatenate(([0], np.cumsum(sizes[rest])[:-1]))
            shared = np.add.reduceat(mark[rest_tokens], starts)
            mark[own] = 0
            union = sizes[one] + sizes[rest] - shared
            near = rest[shared * threshold.denominator >= union * threshold.numerator]
            component[near] = seed
            queue.extend(near.tolist())
    return component


def distances(values: np.ndarray, bounds: np.ndarray, row: int) -> np.ndarray:
    """Jaccard distance of every set to the set ``row``; no set is empty."""
    own = values[bounds[row]:bounds[row + 1]]
    shared = np.add.reduceat(np.isin(values, own), bounds[:-1], dtype=np.int64)
    return 1 - shared / (len(own) + np.diff(bounds) - shared)


def _links(groups: DataFrame, texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Edges ``a, b`` that connect, within each group, exactly the documents linked there.

    The ends are structs ``id, text_key``, as several texts may share an id.

    A large group is compared in slices, each with the group's first document
    (its pivot) in it. Two documents that both turn out to be connected with the pivot need
    no comparison with each other. What is left are links of the others, across
    slices. Jaccard distance obeys the triangle inequality, so such a link ends
    nowhere nearer to the pivot than the nearest of the others less the
    greatest distance of a link. A group of near copies thus costs its size once.
    """
    id_type = groups.schema["id"].dataType
    schema = T.StructType([T.StructField("pivot", id_type), T.StructField("sliced", T.BooleanType()),
                           T.StructField("a", id_type), T.StructField("a_text", T.LongType()),
                           T.StructField("b", id_type), T.StructField("b_text", T.LongType()),
                           T.StructField("settled", T.BooleanType()), T.StructField("distance", T.DoubleType())])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Every document ``b`` with the first one ``a`` of its component; in slices also its relation to the pivot."""
        sliced = bool(frame["sliced"].iloc[0])
        if sliced:  # the pivot has the smallest id of its group, so it becomes the first row
            frame = frame.sort_values(["id", "text_key"], ignore_index=True)
        sets = [shingle_sets(*word_hashes(data, bounds), words)
                for _, _, data, bounds in text_chunks(pa.array(frame["text"], pa.large_string()))]
        values = np.concatenate([v for v, _ in sets])
        bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(at) for _, at in sets]))))
        component = linked_sets(values, bounds, threshold)
        told = np.arange(len(component)) if sliced else np.flatnonzero(component != np.arange(len(component)))
        ids, keys, first = frame["id"].to_numpy(), frame["text_key"].to_numpy(), component[told]
        return pd.DataFrame({"pivot": frame["pivot"].to_numpy()[told], "sliced": sliced, "a": ids[first], "a_text": keys[first],
                             "b": ids[told], "b_text": keys[told], "settled": first == 0,
                             "distance": distances(values, bounds, 0) if sliced else 0.0})

    counts = groups.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("slices"))
    mine = F.array(F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("slices") - 1)
    sliced = groups.join(counts, "pivot").select(
        "pivot", "id", (F.col("slices") > 1).alias("sliced"), F.explode(F.when(F.col("id") == F.col("pivot"), everywhere).otherwise(mine)).alias("slice"))
    first = materialize(sliced.join(texts, "id").groupBy("pivot", "slice").applyInPandas(compare, schema), "slices")

    far = F.when(~F.col("settled"), F.col("distance"))
    others = (first.where("sliced").groupBy("pivot").agg(F.min(far).alias("nearest"), F.count(far).alias("others"))
              .where("others > 0"))
    reach = F.col("nearest") - float(1 - threshold) - 1e-9
    open_ = materialize(first.where("sliced").join(others, "pivot").where(~F.col("settled") | (F.col("distance") >= reach))
                        .select("pivot", F.col("b").alias("id"), F.col("b_text").alias("text_key"), "settled").distinct(), "across-slices")
    second = _pairs_of_blocks(open_).join(texts, ["id", "text_key"]).withColumn("sliced", F.lit(False))
    edges = first.select("a", "a_text", "b", "b_text").union(
        second.groupBy("pivot", "pair").applyInPandas(compare, schema).select("a", "a_text", "b", "b_text"))
    return edges.select(*[F.struct(F.col(end).alias("id"), F.col(f"{end}_text").alias("text_key")).alias(end) for end in "ab"])


def _pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Deal the rows of each ``pivot`` to tasks so that all pairs meet but those of two settled rows.

    Rows that are not settled fill the first blocks, the settled ones the blocks after them.
    """
    half = max(1, GROUP_ROWS // 2)
    sizes = rows.groupBy("pivot").agg(*[F.ceil(F.count(F.when(which, 1)) / half).cast("int").alias(name) for name, which in (
        ("unsettled_blocks", ~F.col("settled")), ("settled_blocks", F.col("settled")))])
    spread = F.xxhash64("id", "text_key")
    block = F.when(F.col("settled"), F.col("unsettled_blocks") + F.pmod(spread, F.greatest("settled_blocks", F.lit(1)))).otherwise(
        F.pmod(spread, F.col("unsettled_blocks"))).cast("int")
    last = F.col("unsettled_blocks") + F.when(F.col("settled"), 0).otherwise(F.col("settled_blocks")) - 1
    return (rows.join(sizes, "pivot").withColumns({"block": block, "last": last})
            .select("pivot", "id", "text_key", F.explode(F.transform(F.sequence(F.lit(0), F.col("last")), lambda other: F.struct(
                F.least(other, "block").alias("i"), F.greatest(other, "block").alias("j")))).alias("pair")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5,
                    threshold: Fraction | float = Fraction(4, 5)) -> DataFrame:
    """Find near-duplicate documents: ``id, text_key, n_shingles, component, kept`` for every row.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is ``threshold`` or more; links are confirmed on the
    full sets. ``component`` is the smallest id reachable over links, ``kept``
    tells whether the row is the one with that id. ``text_key`` is the
    ``xxhash64`` of the text; it tells apart different texts that share an id.

    A null or word-free text has an empty set and is linked with nothing. A row
    with a null id is never linked: its component is null and it is kept.
    Repeated rows each get a result row, with the same component. Other columns
    of ``docs`` are not read; an empty table gives an empty result.
    """
    threshold = Fraction(threshold).limit_denominator(10_000)
    bands = band_count(float(threshold))
    rows = pick(docs, id=id_col, text=text_col).withColumn("text_key", F.xxhash64("text"))
    sketches = materialize(_sketches(rows, words, bands), "sketches")
    # Documents with equal sets are one class, represented by its smallest id.
    classes = materialize(sketches.where("n > 0 and id is not null").groupBy("p1", "p2", "n")
                          .agg(F.min(F.struct("id", "text_key", "bands")).alias("first"))
                          .select("p1", "p2", "n", "first.*"), "classes")
    groups = materialize(_meetings(classes, bands), "groups")
    wanted = groups.select("id").distinct().join(classes.select("id", "text_key"), "id")
    texts = materialize(rows.join(wanted, ["id", "text_key"]).select("id", "text_key", "text")
                        .dropDuplicates(["id", "text_key"]), "texts")
    found = connected_components(_links(groups, texts, words, threshold))
    found = found.select("node.id", "node.text_key", F.col("component.id").alias("component"),
                         F.col("component.text_key").alias("first_text"))
    named = classes.join(found, ["id", "text_key"], "left").select(
        "p1", "p2", "n", F.coalesce("component", "id").alias("component"), F.coalesce("first_text", "text_key").alias("first_text"))
    alone = F.col("id").isNull() | F.col("component").isNull()
    return (sketches.join(named, ["p1", "p2", "n"], "left")
            .select("id", "text_key", F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"),
                    (alone | ((F.col("id") == F.col("component")) & (F.col("text_key") == F.col("first_text")))).alias("kept")))
