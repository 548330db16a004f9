"""The first n rows of an inner join under an order, without joining the whole table.

Only rows among the first k of the left side (under the same order) can be
among the first n joined rows once those k rows already yield n matches: any
later left row ranks below all of them. So the job takes the first k left
rows (a per-task top-k, then one merge of k rows), joins just those, and
takes four times as many until n matches appear or the left side is exhausted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerlens.sources.tables import written


def top_n_joined(left: DataFrame, right: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows of ``left`` inner-joined to ``right`` on ``key``, under ``order``.

    ``order`` must be a total order on ``left`` (end it with a unique column).
    ``right`` must have at most one row per key, as a dimension table does.
    """
    k = max(n, 1) * 2
    while True:
        candidates = written(left.orderBy(*order).limit(k), "candidates")
        matched = right.join(candidates.select(key).distinct(), key, "left_semi")
        joined = written(candidates.join(matched, key), "matches")
        if joined.count() >= n or candidates.count() < k:
            return joined.orderBy(*order).limit(n)
        k *= 4
