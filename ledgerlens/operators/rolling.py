"""Trailing time-window aggregates per key, exact at the window edges and safe under skew.

For a row of key ``k`` at time ``t`` a feature with window ``W`` aggregates the
key's rows whose time lies in ``(t - W, t]``. Rows at exactly ``t`` count only up
to this row in ``tiebreak`` order, so two rows at the same second get different
running totals, and a row exactly ``W`` earlier is excluded. SQL's
``RANGE BETWEEN INTERVAL W PRECEDING AND CURRENT ROW`` gets both edges wrong.

Each row therefore enters its windows at ``t`` and leaves a window of length
``W`` at ``t + W``, before the rows of that instant. The running sum of what
enters and leaves is the answer at every row.

A key may hold a large share of all rows (a settlement account), so the running
sums are computed per key and slice of time. A slice is an hour, or shorter if some
window is not a whole number of hours: every window is a whole number of slices.
Each slice opens with the totals of the slices that its windows reach back to. No
task has to hold more than an hour of one key's rows.

Leading windows ``[t, t + W)`` are the same thing with time running backwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parse import epoch_micros

HOUR = timedelta(hours=1)
# Order within one instant: what leaves a window goes before what enters it.
LEAVES, ENTERS = 0, 1


@dataclass(frozen=True)
class TrailingFeature:
    """One trailing aggregate.

    ``value`` is summed over the window (NULLs skipped, NULL when the window
    holds no non-NULL value); with ``value=None`` the rows are counted. A window of
    ``None`` reaches back to the key's first row.
    """

    name: str
    window: timedelta | None
    value: Column | None = None


def _micros(window: timedelta | None) -> int | None:
    return None if window is None else (window.days * 86_400 + window.seconds) * 1_000_000 + window.microseconds


def _result_type(df: DataFrame, value: Column | None) -> T.DataType:
    if value is None:
        return T.LongType()
    vtype = df.select(value.alias("v")).schema["v"].dataType
    if isinstance(vtype, T.DecimalType):
        return T.DecimalType(min(38, vtype.precision + 10), vtype.scale)
    if isinstance(vtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()


def add_trailing_features(
    df: DataFrame,
    features: list[TrailingFeature],
    *,
    key: str = "user_id",
    ts: str = "txn_timestamp",
    tiebreak: str = "txn_id",
    ahead: bool = False,
) -> DataFrame:
    """Add one column per feature to ``df``.

    With ``ahead`` the windows lead: ``[t, t + W)``, where rows at exactly ``t``
    count from this row on in ``tiebreak`` order.

    ``(key, tiebreak)`` must identify a row. Rows with a NULL key or time get
    NULL features. All features share one shuffle and one sort of the rows.
    """
    if not features:
        return df
    rows = df.withColumns({"__us": -epoch_micros(F.col(ts)) if ahead else epoch_micros(F.col(ts)), **{
        f"__v{i}": F.lit(None).cast("long") if f.value is None else _summable(df, f.value)
        for i, f in enumerate(features)}}).withColumn("__valid", F.col(key).isNotNull() & F.col("__us").isNotNull())
    length = gcd(_micros(HOUR), *[_micros(f.window) for f in features if f.window])

    sums = []
    for i, f in enumerate(features):
        counted = F.lit(1) if f.value is None else F.col(f"__v{i}")
        sums += [F.count(counted).alias(f"__n{i}"), F.sum(f"__v{i}").alias(f"__s{i}")]
    totals = rows.where("__valid").groupBy(key, _slice_start(length).alias("__slice")).agg(*sums)
    opening = []
    for i, f in enumerate(features):
        reach = Window.partitionBy(key).orderBy("__slice").rangeBetween(
            -_micros(f.window) if f.window else Window.unboundedPreceding, -1)
        opening += [F.sum(c).over(reach).alias(c) for c in (f"__n{i}", f"__s{i}")]
    opening = totals.select(key, "__slice", *opening)

    # An opening total has no time, so it sorts before all rows of its slice.
    running = Window.partitionBy(key, "__slice").orderBy(
        F.col("__us").asc_nulls_first(), "__turn", F.desc(tiebreak) if ahead else F.asc(tiebreak)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outputs = []
    for i, f in enumerate(features):
        count = F.sum(f"__n{i}").over(running)
        value = count if f.value is None else F.when(count > 0, F.sum(f"__s{i}").over(running))
        outputs.append(F.when(F.col("__valid"), value).cast(_result_type(df, f.value)).alias(f.name))
    changes = _changes(rows, df.columns, features, length, key, tiebreak)
    # Rows that come from a join on the key already lie together by key, and Spark would leave them so.
    slices = changes.unionByName(opening, allowMissingColumns=True).repartition(key, "__slice")
    return (slices.select("*", *outputs)
            .where(F.col("__turn") == ENTERS).select(*df.columns, *[f.name for f in features]))


def _slice_start(length: int) -> Column:
    return F.col("__us") - F.pmod("__us", F.lit(length))


def _changes(rows: DataFrame, columns: list[str], features: list[TrailingFeature], length: int, key: str,
             tiebreak: str) -> DataFrame:
    """Each row where it enters its windows, and once more where it leaves each of them.

    Adds ``__us``, ``__turn``, ``__slice`` (its start) and per feature the
    change in count ``__n`` and sum ``__s``. Only entering rows carry ``columns`` other
    than the key; what leaves at one instant needs no order. Rows without a key or time are spread over made-up slices.
    """
    def event(turn: int, window: int) -> Column:
        fields = [F.lit(turn).alias("__turn"), (F.col("__us") + window).alias("__us")]
        for i, f in enumerate(features):
            value, one = F.col(f"__v{i}"), F.lit(1)
            if turn == LEAVES:
                value, one = (-value, -one) if _micros(f.window) == window else (F.lit(None), F.lit(0))
            count = one if f.value is None else F.when(F.col(f"__v{i}").isNotNull(), one).otherwise(0)
            fields += [count.cast("long").alias(f"__n{i}"), value.cast(rows.schema[f"__v{i}"].dataType).alias(f"__s{i}")]
        return F.struct(*fields)

    leaving = [event(LEAVES, w) for w in sorted({_micros(f.window) for f in features if f.window})]
    events = rows.select(*columns, "__valid", F.inline(F.array(event(ENTERS, 0), *leaving)))
    enters = F.col("__turn") == ENTERS
    # Most rows count for some features only; what never entered need not leave.
    counts = F.lit(False)
    for i in range(len(features)):
        counts = counts | (F.col(f"__n{i}") != 0)
    start = F.when(F.col("__valid"), _slice_start(length)).otherwise(F.xxhash64(tiebreak))
    return events.where(enters | (F.col("__valid") & counts)).select(
        *[F.col(c) if c == key else F.when(enters, F.col(c)).alias(c) for c in columns],
        *[c for c in events.columns if c not in columns], start.alias("__slice"))


def _summable(df: DataFrame, value: Column) -> Column:
    """``value`` in its own decimal type, else as long or double, so that its negative fits too."""
    kind = df.select(value.alias("v")).schema["v"].dataType
    return value if isinstance(kind, T.DecimalType) else value.cast(_result_type(df, value))


def add_trailing_sum(df: DataFrame, *, value: str, window: timedelta, output: str,
                     key: str = "user_id", ts: str = "txn_timestamp", tiebreak: str = "txn_id") -> DataFrame:
    """Trailing sum of ``value`` per ``key`` over ``(t - window, t]`` with row-level ties."""
    return add_trailing_features(df, [TrailingFeature(output, window, F.col(value))],
                                 key=key, ts=ts, tiebreak=tiebreak)


def add_trailing_count(df: DataFrame, *, window: timedelta, output: str,
                       key: str = "user_id", ts: str = "txn_timestamp", tiebreak: str = "txn_id") -> DataFrame:
    """Trailing row count per ``key`` over ``(t - window, t]``, the row itself included."""
    return add_trailing_features(df, [TrailingFeature(output, window)],
                                 key=key, ts=ts, tiebreak=tiebreak)
