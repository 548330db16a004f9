"""Exact top-k inner products by reading score-sorted lists without random access.

For every dimension the candidates are listed by component, so that for any
query each list runs from its largest to its smallest contribution. Reading all
lists to some depth bounds every candidate's total from below and above: what was
not read yet contributes at most the last value read. Candidates whose upper
bound stays under the k-th best lower bound cannot qualify and are left behind;
the totals of the others are then completed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialize, pick

CANDIDATE_ROWS, QUERY_ROWS = 8192, 1024  # rows that meet in one task, about
DEPTHS = (0.5, 0.75, 0.9)  # shares of the lists after which bounds are compared


def best_in_block(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``query, candidate, score`` that hold every query's ``k`` best candidates, ties included.

    ``own[i]`` is the row of query ``i`` itself among the candidates, or -1.
    Whole numbers are summed in the narrowest type that holds all sums exactly.
    """
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(candidates, axis=0)
    alive = np.ones((len(queries), len(candidates)), dtype=bool)
    alive[np.flatnonzero(own >= 0), own[own >= 0]] = False
    open_ = np.arange(len(queries))
    for depth in DEPTHS if len(candidates) > 4 * k else ():
        read = int(depth * len(candidates))
        last_high, last_low = lists[-read], lists[read - 1]  # last values read from either end
        high, low = candidates >= last_high, candidates <= last_low
        upper = up[open_] @ np.where(high, candidates, last_high).T + down[open_] @ np.where(low, candidates, last_low).T
        lower = up[open_] @ np.where(high, candidates, lists[0]).T + down[open_] @ np.where(low, candidates, lists[-1]).T
        lower[~alive[open_]] = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        bar = np.partition(lower, -k, axis=1)[:, -k]
        alive[open_] &= upper >= bar[:, None]
        open_ = open_[alive[open_].sum(axis=1) > 2 * k]
        if not len(open_):
            break
    at, who, score = [], [], []
    for i in range(len(queries)):
        left = np.flatnonzero(alive[i])
        total = (candidates[left] @ queries[i]).astype(np.int64)
        if len(left) > k:
            best = total >= np.partition(total, -k)[-k]
            left, total = left[best], total[best]
        at.append(np.full(len(left), i))
        who.append(left)
        score.append(total)
    return np.concatenate(at), np.concatenate(who), np.concatenate(score)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int, *, id_col: str = "vec_id",
               vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: ``query_id, rank, id, score``.

    Components count as ``floor(scale * x)``, scores are their integer inner
    products and have to fit 64 bits. A row is no candidate for a query with
    its own id; ties go to the smaller id, and a query with fewer candidates gets
    them all. Vectors that are null or hold null or non-finite components take
    no part, nor do rows with a null id; only vectors of equal length are
    compared, and repeated rows count once. Other columns are not read.
    """
    def whole(df: DataFrame) -> DataFrame:
        parts = F.col("vector").cast("array<double>")
        finite = F.forall(parts, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
        return (pick(df, id=id_col, vector=vector_col).where("id is not null and vector is not null").where(finite)
                .select("id", F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"), F.size(parts).alias("length"))
                .dropDuplicates(["id"]))

    all_, asked = materialize(whole(vectors), "candidates"), materialize(whole(queries), "queries")
    blocks, turns = -(-all_.count() // CANDIDATE_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1
    mine, theirs = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, turns))
    left = all_.select("id", "vector", "length", mine.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    right = asked.select("id", "vector", "length", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), theirs.alias("turn"))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(wanted):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids, names = candidates["id"].to_numpy(), wanted["id"].to_numpy()
        own = pd.Index(ids).get_indexer(names)
        at, who, score = best_in_block(np.stack(wanted["vector"]), np.stack(candidates["vector"]), own, k)
        return pd.DataFrame({"query_id": names[at], "id": ids[who], "score": score})

    keys = ["length", "block", "turn"]
    kind = all_.schema["id"].dataType.simpleString()
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, f"query_id {kind}, id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
