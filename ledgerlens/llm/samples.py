"""Bounded, reproducible training samples from labelled text tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def draw_balanced(rows: DataFrame, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label of ``rows(id, label, ...)``, and all labels' counts.

    Rows are chosen by a hash of their ids, so the choice does not depend on
    their order or partitions. Only one count per label reaches the caller.
    """
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows.limit(0), counts
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_label / n))])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0
    return rows.where(drawn < share[F.col("label")]), counts


def balanced_sample(rows: DataFrame, per_label: int) -> tuple[pd.DataFrame, dict]:
    """The rows of ``draw_balanced`` in the order of their ids, as a local table."""
    drawn, counts = draw_balanced(rows, per_label)
    return drawn.orderBy("id").toPandas(), counts
