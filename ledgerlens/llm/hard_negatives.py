"""Hard negatives for contrastive training: exact searches by inner product with pruned lists.

Candidates are dealt into buckets of nearly equal vector length. Within a bucket
every coordinate of the unit vectors has its own sorted list. A score that is
still good enough means, for a bucket, a smallest cosine; that bounds the angle to
the anchor and so leaves only a range of values in each coordinate. The ranges of
the anchor's largest coordinates are cut out of the sorted lists and intersected,
and the candidates left are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialize, pick

LENGTH_RATIO = 0.9  # shortest to longest vector of a bucket
FOCUS = 4  # coordinates of an anchor whose ranges are intersected
FIRST_ROWS = 256  # candidates of a block that set the first bar
CANDIDATE_ROWS, ANCHOR_ROWS = 8192, 16_384  # rows that meet in one task, about
_SLACK = 1e-5  # for rounding in the ranges


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))
    return vectors / np.where(length > 0, length, 1)[:, None], length


class SortedLists:
    """A bucket's candidates with the sorted list of each coordinate."""

    def __init__(self, vectors: np.ndarray):
        units, length = _unit(vectors)
        self.longest = float(length.max(initial=0))
        self.order = np.argsort(units, axis=0)
        self.values = np.take_along_axis(units, self.order, axis=0)
        self.units = units

    def feasible(self, anchor: np.ndarray, length: float, bar: float) -> np.ndarray | None:
        """Rows that can score ``bar`` or more with an anchor given as unit vector and length.

        None stands for all rows: a bar of zero or less excludes nothing.
        """
        if bar <= 0:
            return None
        cosine = bar / (length * self.longest) if length * self.longest else math.inf
        if cosine > 1 + _SLACK:
            return np.zeros(0, dtype=np.int64)
        spread = math.acos(min(1.0, cosine))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus], -1, 1))
        low = np.cos(np.minimum(angle + spread, math.pi)) - _SLACK
        high = np.cos(np.maximum(angle - spread, 0)) + _SLACK
        cuts = [(np.searchsorted(self.values[:, f], a), np.searchsorted(self.values[:, f], b, side="right"))
                for f, a, b in zip(focus, low, high)]
        shortest = min(range(len(focus)), key=lambda i: cuts[i][1] - cuts[i][0])
        first, last = cuts[shortest]
        if last - first == len(self.units):
            return None
        rows = self.order[first:last, focus[shortest]]
        for i, f in enumerate(focus):
            if i != shortest:
                value = self.units[rows, f]
                rows = rows[(value >= low[i]) & (value <= high[i])]
        return np.sort(rows)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones the first."""
    if len(scores) > k:
        cut = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > cut)
        scores_at = np.concatenate((above, np.flatnonzero(scores == cut)[:k - len(above)]))
        return scores_at
    return np.arange(len(scores))


def best_in_ranges(anchors: np.ndarray, wanted: list[list[tuple[float, float]]], allowed, candidates: np.ndarray,
                   k: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """For every anchor and each of its score ranges, the ``k`` best candidates scoring within it.

    ``wanted[i]`` lists anchor ``i``'s ranges, both ends included; ``allowed(i)`` is the
    mask of candidates it may take. Returns ``(anchor, range, candidates, scores)``.
    Whole numbers are multiplied in the narrowest type that holds all sums exactly.
    """
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * anchors.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    lists = SortedLists(candidates)
    units, lengths = _unit(anchors)
    anchors, candidates = anchors.astype(kind), candidates.astype(kind)
    found = []
    for i, anchor in enumerate(anchors):
        may = allowed(i)
        # The k-th best of a few rows within a range is a first bar for that range.
        few = (candidates[:FIRST_ROWS] @ anchor)[may[:FIRST_ROWS]]
        bar = math.inf
        for low, high in wanted[i]:
            if low > high:
                continue
            inside = few[(few >= low) & (few <= high)]
            bar = min(bar, max(low, float(np.partition(inside, -k)[-k])) if len(inside) >= k else low)
        rows = lists.feasible(units[i], lengths[i], bar)
        rows = np.flatnonzero(may) if rows is None else rows[may[rows]]
        score = candidates[rows] @ anchor
        for r, (low, high) in enumerate(wanted[i]):
            inside = np.flatnonzero((score >= low) & (score <= high))
            best = inside[_best(score[inside], k)]
            if len(best):
                found.append((i, r, rows[best], score[best].astype(np.int64)))
    return found


def _whole(df: DataFrame, scale: int, **columns: str) -> DataFrame:
    """Usable rows ``id, label, vector, square, bucket``, one per id, with whole-number vectors."""
    rows = pick(df, **columns)
    parts = F.col("vector").cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    rows = rows.where("id is not null and label is not null and size(vector) > 0").where(finite).select(
        "id", "label", F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    bucket = F.when(F.col("square") > 0, F.floor(F.log("square") / (-2 * math.log(LENGTH_RATIO)))).otherwise(-1)
    return rows.withColumn("square", square).withColumn("bucket", F.concat_ws("/", F.size("vector"), bucket))


def _blocks(rows: DataFrame, per_task: int) -> int:
    return -(-rows.count() // per_task) or 1


def _search(candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best candidates in every range of every anchor: ``anchor_id, range, id, score, rank``.

    ``anchors`` has ``id, label, vector, square`` and ``ranges``, an array of ``low, high``. Blocks
    of a bucket meet blocks of anchors; for positives only those of one label.
    """
    scope = F.col("label").cast("string") if same_label else F.lit("")
    turns = _blocks(anchors, ANCHOR_ROWS)
    buckets = candidates.groupBy(scope.alias("scope"), "bucket").agg(
        F.ceil(F.count("*") / CANDIDATE_ROWS).cast("int").alias("blocks"), F.first(F.size("vector")).alias("width"),
        F.max("square").alias("longest"))
    buckets = materialize(buckets, "buckets")
    # An anchor skips the buckets whose longest vector is too short for its least wanted score.
    least = F.array_min("ranges.low")
    reached = (least <= 0) | (least * least <= F.col("square") * F.col("longest") * (1 + _SLACK))
    left = (candidates.withColumn("scope", scope).join(buckets.select("scope", "bucket", "blocks"), ["scope", "bucket"])
            .select("scope", "bucket", "id", "label", "vector", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
                    F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn")))
    right = (anchors.withColumns({"scope": scope, "width": F.size("vector")}).join(buckets, ["scope", "width"]).where(reached)
             .select("scope", "bucket", "id", "label", "vector", "ranges", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int").alias("turn")))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asking):
            return pd.DataFrame({"anchor_id": [], "range": [], "id": [], "score": []})
        block = block.sort_values("id")
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        names, own = asking["id"].to_numpy(), asking["label"].to_numpy()
        wanted = [[(r["low"], r["high"]) for r in ranges] for ranges in asking["ranges"]]
        if same_label:
            def allowed(i: int) -> np.ndarray:
                return (labels == own[i]) & (ids != names[i])
        else:
            def allowed(i: int) -> np.ndarray:
                return labels != own[i]
        found = best_in_ranges(np.stack(asking["vector"]), wanted, allowed, np.stack(block["vector"]), k)
        if not found:
            return pd.DataFrame({"anchor_id": [], "range": [], "id": [], "score": []})
        size = [len(rows) for _, _, rows, _ in found]
        return pd.DataFrame({"anchor_id": names[np.repeat([f[0] for f in found], size)], "range": np.repeat([f[1] for f in found], size),
                             "id": ids[np.concatenate([f[2] for f in found])], "score": np.concatenate([f[3] for f in found])})

    keys = ["scope", "bucket", "block", "turn"]
    kind = candidates.schema["id"].dataType.simpleString()
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, f"anchor_id {kind}, range int, id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Near misses for training: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as ``floor(scale * x)`` and scores are integer inner products.
    An anchor's positives are its ``positives`` best other rows of the same label. For each
    of them come the ``negatives`` best rows of other labels that score between ``low`` and
    ``high`` percent of it, which is hard but unlikely to be a hidden positive. Higher
    scores come first, ties go to the smaller id; where there are fewer, all are given.

    ``is_anchor`` is a condition on ``id``. Rows with a null id or label, a null or empty vector,
    or a null or non-finite component take no part; only vectors of equal width are compared,
    and rows that share an id count once, the first by value. Other columns are not read. An
    empty table gives an empty result.
    """
    rows = materialize(_whole(vectors, scale, id=id_col, label=label_col, vector=vector_col), "vectors")
    everything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    anchors = materialize(rows.where(is_anchor).select("id", "label", "vector", "square", everything.alias("ranges")), "anchors")
    near = materialize(_search(rows, anchors, positives, same_label=True)
                       .select(F.col("anchor_id").alias("anchor"), "rank", F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")), "positives")
    # A whole score s of p's range has low * p <= 100 * s <= high * p.
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("found"))
    ranges = ranges.select("id", F.transform("found", lambda p: F.struct(
        F.ceil(low * p["positive_score"] / 100).cast("double").alias("low"),
        F.floor(high * p["positive_score"] / 100).cast("double").alias("high"))).alias("ranges"))
    asked = materialize(anchors.drop("ranges").join(ranges, "id"), "ranges")
    far = _search(rows, asked, negatives, same_label=False)
    return far.join(near.withColumnRenamed("rank", "place"), (F.col("anchor_id") == F.col("anchor")) & (F.col("range") == F.col("place") - 1)).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
