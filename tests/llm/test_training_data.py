"""Packing, prefix tries and hard negatives against plain versions and odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import packing, queries
from ledgerlens.llm.hard_negatives import SortedLists, hard_negatives
from ledgerlens.llm.prefix_trie import numbered_turns, prefix_trie, subtree_totals

TURNS = "conv_id long, turn long, role string, text string"


def assert_gapless(rows, capacity: int) -> int:
    """Check that pieces fill their sequences from offset 0 without gaps; returns the number of sequences."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).integers(1, 513, 20_000), np.random.default_rng(2).integers(171, 200, 3000),
    np.minimum(512, np.random.default_rng(3).lognormal(5, 1, 20_000).astype(int) + 1), np.array([512] * 7 + [1]), np.array([3])])
def test_plans_waste_little(lengths):
    plan = packing.PackingPlan(np.bincount(lengths, minlength=513), 512)
    lengths = np.sort(lengths)
    sequence, offset = plan.place(lengths, np.arange(len(lengths)) - np.searchsorted(lengths, lengths))
    loads = np.bincount(sequence, weights=lengths)
    assert len(loads) == plan.sequences and loads.max() <= 512
    order = np.lexsort((offset, sequence))
    before = np.concatenate(([0], np.cumsum(lengths[order])[:-1])) - np.repeat(np.cumsum(loads) - loads, np.bincount(sequence))
    assert (before == offset[order]).all()
    halves = int((lengths > 256).sum())
    pairs = -(-len(lengths) // 2) if lengths.min() > 170 else 0
    assert plan.sequences <= 1.02 * max(lengths.sum() / 512, halves, pairs) + 2


def test_packed_documents_carry_all_tokens(spark):
    path = queries.tokenizer_path()
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = [None, "", " ", "word", "word", "a " * 64, "a " * 63, *(" ".join(rng.choices(["tree", "sea", "stonewall"], k=rng.randrange(300))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, "word", 0), (None, "word", 0)], "doc_id int, text string, length int")
    got = packing.pack_documents(docs, path, 64).collect()
    assert_gapless(got, 64)
    assert len([r for r in got if r.id is None]) == 1 and len([r for r in got if r.id == 3]) == 2
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in got if r.id == i})
        cut = [ids[a:a + 64] for a in range(0, len(ids), 64)]
        assert own == [(n, 64 * n, len(c), zlib.crc32(np.array(c, "<u4"))) for n, c in enumerate(cut)]
    assert packing.pack_documents(docs.where("false"), path, 64).count() == 0


def test_sequences_hold_their_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_ROWS", 10)
    rows = [(i, 0, [i] * (i % 9 + 1)) for i in range(200)]
    pieces = spark.createDataFrame(rows, "id int, piece int, ids array<int>").withColumn("length", F.size("ids").cast("long"))
    packed = packing.pack(pieces, 16)
    sequences = assert_gapless(packed.collect(), 16)
    joined = packing.packed_sequences(packed).collect()
    assert len(joined) == sequences
    assert sorted(x for r in joined for x in r.ids) == sorted(x for _, _, ids in rows for x in ids)
    assert all(r.ids[start] != r.ids[start - 1] for r in joined for start in r.starts if start)


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def test_trie_equals_a_plain_one(spark):
    # Made-up chats: few different turns, so that many share beginnings, and some far deeper than a band.
    rng = random.Random(8)
    chats = {c: [(rng.choice(["user", ""]), rng.choice(["é", "hello", ""])) for _ in range(rng.randrange(6))] for c in range(400)}
    chats |= {1000 + c: [("user", "x")] * 290 + [("user", str(c % 2))] * c for c in range(5)}
    rows = [(c, t, r or None, x or None) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 0, "user", "lost"))
    turns = numbered_turns(spark.createDataFrame(rows, TURNS).repartition(5))
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefix_trie(turns, everyone).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain_trie(chats)
    assert prefix_trie(turns.where("false")).count() == 0


def test_turns_are_numbered_in_order(spark):
    # Made-up turns with missing and repeated numbers, in two stretches.
    rows = [(1, None, "b", "first"), (1, 5000, "a", "last"), (1, 2, "z", "third"), (1, 2, "a", "second"), (1, 2, "z", "third"), (2, 7, None, None)]
    got = numbered_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "depth").collect()
    assert [(r.conv_id, r.depth, r.text) for r in got] == [
        (1, 1, "first"), (1, 2, "second"), (1, 3, "third"), (1, 4, "third"), (1, 5, "last"), (2, 1, "")]


def test_totals_do_not_depend_on_the_band(spark):
    # One chain of 40 nodes with a side branch at depth 20.
    paths = [(c, d, d if c == 0 or d < 20 else 100 + d) for c in (0, 1) for d in range(40 - 10 * c)]
    df = spark.createDataFrame(paths, "conv_id long, depth long, node long")
    own = df.select("node").distinct().withColumn("n", F.lit(1))
    for band in (2, 3, 7, 64):
        got = {r.node: r.n for r in subtree_totals(df, own, ["n"], band).collect()}
        assert got == {**{d: 50 - d if d < 20 else 40 - d for d in range(40)}, **{100 + d: 30 - d for d in range(20, 30)}}


def plain_negatives(rows, anchors) -> list[tuple]:
    rows = sorted((r for r in rows if r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])), key=lambda r: r[0])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    out = []
    for i in np.flatnonzero(anchors(ids)):
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            out += [(ids[i], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(near[:3], 1)]
    return sorted(tuple(int(v) for v in r) for r in out)


def test_negatives_equal_a_full_search(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), ((centres[i % 6] + rng.normal(size=8) * 0.3) * rng.choice([0.1, 1, 3])).tolist()) for i in range(1500)]
    rows += [(2000 + i, i % 3, rows[0][2]) for i in range(60)] + [(3000, 1, [0.0] * 8), (3001, 1, None), (3002, None, [1.0] * 8)]
    rows += [(3003, 1, [float("nan")] + [1.0] * 7), (3004, 1, [None] + [1.0] * 7), (3005, 1, [])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit(0))
    got = hard_negatives(df, F.col("id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, lambda ids: ids % 20 == 0)
    assert hard_negatives(df.where("false"), F.col("id") % 20 == 0).count() == 0


def test_feasible_rows_hold_all_good_ones():
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 6))
    lists = SortedLists(vectors)
    left = 0
    for anchor in rng.normal(size=(40, 6)):
        length = np.linalg.norm(anchor)
        bar = 0.9 * length * lists.longest
        rows = lists.feasible(anchor / length, length, bar)
        left += len(rows)
        assert set(np.flatnonzero(vectors @ anchor >= bar)) <= set(rows.tolist())
    assert left < 0.2 * 40 * len(vectors)
