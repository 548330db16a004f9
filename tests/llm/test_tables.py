"""Mixtures, shards, vectors, tool calls and the pipeline against plain versions and odd rows."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.score_lists import best_in_block, top_scores
from ledgerlens.llm.sharding import assign_shards, write_shards
from ledgerlens.llm.tool_calls import format_tool_chats
from ledgerlens.llm.vector_links import Codebooks, linked_vectors

DOCUMENTS = "doc_id long, text string, source string"


def fill_levels(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by resharing, round by round, what exceeds the limits."""
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def test_shards_are_minimax_and_gapless(spark, scratch):
    rows = [(i, "x" * (i * 37 % 400) + str(i % 150), "s") for i in range(600)] + [(1000, None, "s"), (1001, None, "s"), (7, "again", "s")]
    df = spark.createDataFrame(rows, DOCUMENTS)
    got = assign_shards(df, 8).collect()
    assert len(got) == len(rows)
    text = {}
    loads = np.zeros(8)
    for r in got:
        loads[r.shard] += r.size
        text.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(len(shards) == 1 for shards in text.values())
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    # No contiguous cut of the same groups into 8 parts has a smaller largest part.
    groups: dict = {}
    for r in df.select(F.pmod(F.xxhash64("text"), F.lit(1 << 16)).alias("b"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).alias("n")).collect():
        groups[r.b] = groups.get(r.b, 0) + r.n
    sizes = [groups[b] for b in sorted(groups)]

    def parts(capacity):
        used, load = 1, 0
        for size in sizes:
            used, load = (used + 1, size) if load + size > capacity else (used, load + size)
        return used

    assert loads.max() == min(c for c in range(max(sizes), sum(sizes)) if parts(c) <= 8)
    assert assign_shards(df.where("false"), 8).count() == 0
    unique = df.where("doc_id < 600 and text <> 'again'")
    write_shards(unique, assign_shards(unique, 3), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 600


def test_one_text_with_a_third_of_all_rows_leaves_the_others_even(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}", "s") for i in range(3000)]
    sizes = sorted(r.b for r in assign_shards(spark.createDataFrame(rows, DOCUMENTS), 10).groupBy("shard").agg(F.sum("size").alias("b")).collect())
    assert len(sizes) == 10 and sizes[-2] < 1.5 * sum(sizes[:-1]) / 9


def odd_vectors(rng) -> list:
    rows = [(i, rng.normal(size=8).tolist(), i % 3) for i in range(300)]
    rows += [(1000 + i, (np.array(rows[i % 9][1]) * (1 + i) + rng.normal(scale=0.01, size=8)).tolist(), i % 9 % 3) for i in range(120)]
    nan, inf = float("nan"), float("inf")
    return rows + [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [1.0, None] * 4, 1), (2003, [nan] * 8, 1),
                   (2004, [inf] + [1.0] * 7, 1), (2005, rows[0][1], None), (2006, [1.0, 2.0], 1), (2007, [2.0, 4.0], 1)]


def test_linked_vectors_match_all_pairs(spark):
    rows = odd_vectors(np.random.default_rng(2))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.id: r for r in linked_vectors(df, 0.98).collect()}
    assert len(got) == len(rows)
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 2000 or i > 2005}
    label = {i: label for i, _, label in rows}
    for i in got:
        near = [j for j in usable if i in usable and i != j and label[i] == label[j] and len(usable[i]) == len(usable[j])
                and usable[i] @ usable[j] >= 0.98]
        assert got[i].n_links == len(near)
        assert got[i].component == min([i, *[got[j].component for j in near]]) and got[i].kept == (got[i].component == i)
    assert linked_vectors(df.where("false"), 0.98).count() == 0


def test_top_scores_match_all_pairs(spark):
    rows = odd_vectors(np.random.default_rng(4)) + [(3000, [0.5] * 8, 0), (3001, [0.5] * 8, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got: dict = {}
    for r in top_scores(df, df.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v, _ in rows if i not in (2000, 2002, 2003, 2004)}
    for q in (i for i in whole if i % 20 == 0):
        scores = [(i, int(whole[q] @ v)) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        assert got[q] == sorted(scores, key=lambda s: (-s[1], s[0]))[:5]
    assert set(got) == {i for i in whole if i % 20 == 0}
    assert top_scores(df.where("false"), df, 5).count() == 0


def test_scores_beyond_float_precision():
    big = np.array([[2**30, 1], [2**30, 2], [-2**30, 5]], dtype=np.int64)
    _, who, score = best_in_block(big[:1], big, np.array([0]), 1)
    assert who.tolist() == [1] and score.tolist() == [2**60 + 2]


# Chat turns made up for the test.
SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}, "required": ["a", "b"]}}
CHATS = [
    (1, 0, "user", "sum?", None, None),
    (1, 1, "assistant", None, [("c2", "add", '{"b": "$c1", "a":1}'), ("c1", "add", '{"b":2, "a":1}'), ("x", "fly", "{}"), ("y", "add", "[")], None),
    (1, 2, "tool", "3", None, "c1"), (1, 3, "tool", "late", None, "c1"), (1, 4, "tool", "?", None, "nobody"),
    (2, 0, "assistant", "loop", [("p", "add", '{"a": "$q"}'), ("q", "add", '{"a": "$p"}')], None),
    (None, None, None, None, None, None),
]


def test_tool_calls_are_linked_and_ordered(spark):
    schema = ("conv_id long, turn int, role string, text string, "
              "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    df = spark.createDataFrame(CHATS, schema)
    rows = format_tool_chats(df, SCHEMAS).orderBy("conv_id", "at", "depth", "turn", "part", "place").collect()
    first = [(r.kind, r.call_id, r.status, r.faults) for r in rows if r.conv_id == 1 and r.kind != "message"]
    place = {(kind, call, status): i for i, (kind, call, status, _) in enumerate(first)}
    assert place["call", "c1", "linked"] < place["result", "c1", "linked"] < place["call", "c2", "unanswered"]
    assert ("result", "nobody", "orphan", []) in first and ("result", "c1", "repeated", []) in first
    faults = {call: f for kind, call, _, f in first if kind == "call"}
    assert faults == {"c1": [], "c2": ["type:b"], "x": ["unknown_tool"], "y": ["not_an_object"]}
    assert {r.status for r in rows if r.conv_id == 2 and r.kind == "call"} == {"cyclic"}
    record = next(r.record for r in rows if r.call_id == "c1" and r.kind == "call")
    assert record == json.dumps(json.loads(record), sort_keys=True, separators=(",", ":")) and '"a":1,"b":2' in record
    assert sum(r.conv_id is None for r in rows) == 1
    assert format_tool_chats(df.where("false"), SCHEMAS).count() == 0


def test_calls_and_results_that_share_id_and_turn_are_all_kept(spark):
    schema = ("conv_id long, turn int, role string, text string, "
              "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    one, other = ("c", "add", '{"a":1,"b":2}'), ("c", "add", '{"a":5,"b":2}')
    chats = [  # made up for the test
        (1, 1, "assistant", None, [one], None), (1, 1, "assistant", None, [other], None), (1, 1, "assistant", None, [one, one], None),
        (1, 2, "tool", "3", None, "c"), (1, 2, "tool", "7", None, "c"), (1, 2, "tool", "3", None, "c"), (1, None, "tool", "9", None, "d"),
        (2, None, "assistant", None, [("e", "add", '{"a":"$d"}'), ("d", "add", "{}")], None),
        (2, None, "tool", "4", None, "d"), (2, 5, "tool", "4", None, "d"), (2, None, "tool", "4", None, "d"),
    ]
    rows = format_tool_chats(spark.createDataFrame(chats, schema), SCHEMAS).where("kind <> 'message'").collect()
    assert Counter((r.conv_id, r.kind, r.call_id, r.status) for r in rows) == {
        (1, "call", "c", "linked"): 1, (1, "call", "c", "repeated"): 3,
        (1, "result", "c", "linked"): 1, (1, "result", "c", "repeated"): 2, (1, "result", "d", "orphan"): 1,
        (2, "call", "d", "linked"): 1, (2, "call", "e", "unanswered"): 1,
        (2, "result", "d", "linked"): 1, (2, "result", "d", "repeated"): 2}
    assert Counter(json.loads(r.record)["content"] for r in rows if r.kind == "result") == {"3": 2, "7": 1, "9": 1, "4": 3}


def test_different_texts_that_share_an_id_are_compared_on_their_own(spark):
    one, two = (" ".join(f"{word}{i}" for i in range(60)) for word in ("a", "b"))
    rows = [(1, one), (2, one), (2, "clean text of its own"), (3, one + " end"), (3, two), (4, two + " end"), (3, "a third"),
            (5, "c " + two), (3, two), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (2, "clean text of its own"), (3, two), (3, "a third"), (None, one)])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline_stages(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet").withColumn("pieces", F.lit("extra")).withColumn("mix", F.lit(1))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, path), name)
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[0] >= sizes[1] >= sizes[2] == sizes[3] <= sizes[4] == sizes[5] and sizes[1] > 0.95 * sizes[0]


def test_nested_arguments_and_text_conversation_ids(spark):
    # Made-up calls; the schema nests objects, lists and allowed values.
    schemas = {"find": {"properties": {
        "order": {"enum": ["asc", "desc", 1]}, "tags": {"type": "array", "items": {"type": "string"}},
        "where": {"type": "object", "properties": {"year": {"type": "integer"}, "place": {"type": "string"}}, "required": ["year"]}}}}
    cases = [({"order": "asc", "tags": ["a"], "where": {"year": 1}}, []), ({"order": "up"}, ["enum:order"]), ({"order": 1}, []),
             ({"tags": ["a", 2, 3]}, ["type:tags[]"]), ({"tags": "a"}, ["type:tags"]), ({"tags": []}, []),
             ({"where": {"place": 5}}, ["missing:where.year", "type:where.place"]), ({"where": {"year": 1, "day": 2}}, ["unexpected:where.day"])]
    rows = [(f"chat-{i}", 0, "assistant", "", [("c", "find", json.dumps(args))], None) for i, (args, _) in enumerate(cases)]
    rows += [(None, 0, "assistant", "", [("c", "find", "{}")], None), (None, 1, "tool", "found", None, "c")]
    df = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, "
                                     "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    got = format_tool_chats(df, schemas).where("kind = 'call'").collect()
    assert {r.conv_id: sorted(r.faults) for r in got if r.conv_id} == {f"chat-{i}": faults for i, (_, faults) in enumerate(cases)}
    assert [r.status for r in got if r.conv_id is None] == ["linked"]


def test_cells_far_from_a_vector_are_skipped():
    rng = np.random.default_rng(5)
    units = rng.normal(size=(4000, 16)) + 3 * rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cell, _, _, probes = Codebooks.fit(units).encode(units, 0.2)
    assert np.mean([len(p) for p in probes]) < 16
    near = units @ units.T >= 1 - 0.2 ** 2 / 2
    assert all(set(cell[np.flatnonzero(near[i])]) <= set(probes[i]) for i in range(0, 4000, 7))
