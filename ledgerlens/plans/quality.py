"""Data-quality jobs: the store's declared constraints checked as Spark jobs.

Parquet does not enforce keys, required columns or checks, so each check
returns the violating rows tagged with the constraint's name; loads refuse to
write while any remain. Checks follow SQL: a NULL passes every check except a
not-null constraint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (row, column) with a NULL in a required column."""
    tagged = [df.where(F.col(c).isNull()).withColumn("constraint_name", F.lit(f"not_null:{c}")) for c in cols]
    return _union(tagged)


def check_predicates(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Rows where a check is false; NULL (unknown) passes, as in SQL."""
    tagged = [df.where(~F.coalesce(pred, F.lit(True))).withColumn("constraint_name", F.lit(name))
              for name, pred in checks.items()]
    return _union(tagged)


def check_unique(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that occur more than once, with their counts."""
    return df.groupBy(*key).count().where(F.col("count") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows with a non-null key that the parent does not hold."""
    parent_keys = parent.select(F.col(parent_key or key).alias("__k")).distinct()
    return child.where(F.col(key).isNotNull()).join(parent_keys, F.col(key) == F.col("__k"), "left_anti")


def check_lengths(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows whose text is longer than its declared limit, in characters."""
    tagged = [df.where(F.length(F.col(c)) > n).withColumn("constraint_name", F.lit(f"too_long:{c}"))
              for c, n in limits.items()]
    return _union(tagged)


def check_types(df: DataFrame, declared: dict[str, str], max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Values that do not fit their declared type: text too long, numbers too wide or unparseable.

    ``declared`` maps a column to a Spark type name such as ``decimal(12,2)``
    or ``int``; a non-null value whose cast to it fails is a violation.
    """
    parts = [df.where(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull())
             .withColumn("constraint_name", F.lit(f"bad_type:{c}")) for c, t in declared.items()]
    if max_lengths:
        parts.append(check_lengths(df, max_lengths))
    return _union(parts)


def reconcile(left: DataFrame, right: DataFrame, left_name: str = "left_only",
              right_name: str = "right_only") -> DataFrame:
    """Rows on which two results disagree, as multisets, tagged with the side holding them."""
    right = right.select(*left.columns)
    return left.exceptAll(right).withColumn("side", F.lit(left_name)).unionByName(
        right.exceptAll(left).withColumn("side", F.lit(right_name)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
