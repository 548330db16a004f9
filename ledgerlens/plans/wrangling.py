"""Table-scale cleaning and summary jobs.

Each job works row by row with built-in string, array and aggregate functions,
so it runs inside whole-stage code generation on every partition and needs at
most one shuffle for its grouping. Skewed inputs are pre-aggregated per user
before joins (``city_summary``), and outer joins are split into a skew-safe
inner join plus the unmatched rows (``customer_orders``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import lenient_double, lenient_int
from ledgerlens.functions.text import WS_CLASS, blank_to_null, strip_ws, title_case_letter_runs
from ledgerlens.operators.dedup import first_per_key
from ledgerlens.operators.quantile import exact_quantiles


def word_features(docs: DataFrame, text: str = "text", key: str = "doc_id", min_len: int = 4) -> DataFrame:
    """Per document: cleaned words, the long ones, their reversals deduplicated and sorted, and a count.

    Cleaning strips Unicode white space, lower-cases and deletes ``!`` and
    ``.``; words are the pieces between runs of Unicode white space. Lengths
    and reversal work on code points. A NULL text gives empty arrays.
    """
    lowered = F.lower(strip_ws(F.coalesce(F.col(text), F.lit(""))))
    cleaned = F.replace(F.replace(lowered, F.lit("!"), F.lit("")), F.lit("."), F.lit(""))
    words = F.array_remove(F.split(cleaned, f"{WS_CLASS}+"), "")
    return (
        docs.select(F.col(key), words.alias("words"))
        .withColumn("long_words", F.filter("words", lambda w: F.length(w) >= min_len))
        .withColumn("reversed_unique", F.sort_array(F.array_distinct(F.transform("long_words", F.reverse))))
        .withColumn("unique_count", F.size("reversed_unique").cast("int"))
    )


def clean_records(feed: DataFrame) -> DataFrame:
    """Cleaned sign-up records, one per cleaned (first_name, last_name).

    Names are stripped and title-cased per run of letters; age is read as a
    decimal number when possible; a missing or blank city becomes ``Unknown``.
    The kept row is the earliest received, then the smallest raw values in
    column order with NULLs last.
    """
    opened = feed.where(F.col("request_type") == "open")
    city = blank_to_null("city")
    cleaned = opened.select(
        "*",
        title_case_letter_runs(strip_ws("first_name")).alias("__first"),
        title_case_letter_runs(strip_ws("last_name")).alias("__last"),
        lenient_double("user_age").alias("__age"),
        F.when(city.isNull(), F.lit("Unknown")).otherwise(title_case_letter_runs(city)).alias("__city"),
    )
    raw_order = [F.col(c).asc_nulls_last() for c in feed.columns if c != "received_at"]
    kept = first_per_key(cleaned, ["__first", "__last"], [F.col("received_at").asc_nulls_last(), *raw_order])
    return kept.select(
        "user_id",
        F.col("__first").alias("first_name"),
        F.col("__last").alias("last_name"),
        F.col("__age").alias("user_age"),
        F.col("__city").alias("city"),
        "received_at",
    )


def customer_orders(users: DataFrame, txns: DataFrame, threshold=200) -> DataFrame:
    """Users left-joined to their transactions with a strict high-value flag.

    Written as an inner join (whose skewed partitions adaptive execution can
    split) plus the users without any transaction (an anti join against the
    distinct transaction user ids), which equals the left outer join.
    """
    profile = users.select("user_id", "first_name", "last_name", "city")
    t = txns.select("user_id", "txn_id", "txn_amount")
    matched = profile.join(t, "user_id", "inner")
    active = t.select("user_id").distinct()
    unmatched = profile.join(active, "user_id", "left_anti").select(
        "*", F.lit(None).cast("string").alias("txn_id"), F.lit(None).cast("decimal(12,2)").alias("txn_amount"))
    limit = F.lit(Decimal(str(threshold)))
    return matched.unionByName(unmatched).select(
        "user_id", "first_name", "last_name", "city", "txn_id", "txn_amount",
        F.coalesce(F.col("txn_amount") > limit, F.lit(False)).alias("high_value"))


def city_summary(users: DataFrame, txns: DataFrame, threshold=200) -> DataFrame:
    """Per stored city value: users' transaction total, high-value count and user count.

    Transactions are summed per user before the join, so a hot account is
    collapsed inside each map task and the join moves one row per user.
    """
    limit = F.lit(Decimal(str(threshold)))
    per_user = txns.groupBy("user_id").agg(
        F.sum("txn_amount").alias("amount"), F.count_if(F.col("txn_amount") > limit).alias("high"))
    joined = users.select("user_id", "city").join(per_user, "user_id", "left")
    return joined.groupBy("city").agg(
        F.coalesce(F.sum("amount"), F.lit(Decimal("0"))).cast("decimal(22,2)").alias("total_amount"),
        F.coalesce(F.sum("high"), F.lit(0)).cast("long").alias("high_value_count"),
        F.count(F.lit(1)).alias("user_count"),
    )


def _exact_mean_rounded(total: Column, n: Column, digits: int) -> Column:
    # Decimal division keeps 16 fractional digits here, so rounding the quotient
    # equals rounding the exact mean for any count below 10**16.
    return F.round(total / n.cast("decimal(20,0)"), digits).cast("double")


def mean_by_key(df: DataFrame, key: str = "user_id", value: str = "txn_amount", digits: int = 1) -> DataFrame:
    """Mean of ``value`` per key rounded to ``digits`` (half away from zero), and the row count."""
    agg = df.groupBy(key).agg(F.sum(value).alias("__s"), F.count(value).alias("__n"),
                              F.count(F.lit(1)).alias("txn_count"))
    return agg.select(key, F.when(F.col("__n") > 0, _exact_mean_rounded(F.col("__s"), F.col("__n"), digits))
                      .alias("mean_amount"), "txn_count")


def best_key(means: DataFrame, key: str = "user_id") -> DataFrame:
    """The key with the highest rounded mean; ties to the smallest key."""
    return means.where(F.col("mean_amount").isNotNull()).orderBy(
        F.col("mean_amount").desc(), F.col(key).asc()).limit(1).select(key, "mean_amount")


def keys_by_mean(means: DataFrame, key: str = "user_id", list_name: str = "user_ids",
                 count_name: str = "user_count") -> DataFrame:
    """Keys grouped by their rounded mean: the sorted key list and its size per value."""
    return means.groupBy("mean_amount").agg(
        F.sort_array(F.collect_list(key)).alias(list_name), F.count(F.lit(1)).alias(count_name))


def set_compare(df: DataFrame, key: str, left: Column, right: Column) -> DataFrame:
    """Sizes of the intersection, union, left difference and symmetric difference of two key sets.

    ``left`` and ``right`` are row predicates; a key belongs to a set when any
    of its rows meets the predicate. One aggregation per key gives both flags,
    then a global aggregation counts all four sets.
    """
    flags = df.groupBy(key).agg(
        F.max(F.coalesce(left, F.lit(False)).cast("int")).alias("l"),
        F.max(F.coalesce(right, F.lit(False)).cast("int")).alias("r"))
    sizes = flags.agg(
        F.count_if((F.col("l") == 1) & (F.col("r") == 1)).alias("intersection"),
        F.count_if((F.col("l") == 1) | (F.col("r") == 1)).alias("union"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 0)).alias("left_only"),
        F.count_if(F.col("l") != F.col("r")).alias("symmetric_difference"),
    )
    return sizes.select(F.expr(
        "stack(4, 'intersection', intersection, 'union', `union`, 'left_only', left_only, "
        "'symmetric_difference', symmetric_difference) AS (set_name, size)"))


def numeric_profile(values: DataFrame, col: str) -> DataFrame:
    """Sign counts, sums of even and odd values (mathematical parity), maximum and minimum."""
    v = F.col(col)
    even = F.pmod(v, F.lit(2)) == 0
    return values.where(v.isNotNull()).agg(
        F.count_if(v > 0).alias("positive_count"),
        F.count_if(v < 0).alias("negative_count"),
        F.count_if(v == 0).alias("zero_count"),
        F.coalesce(F.sum(F.when(even, v)), F.lit(0)).cast("long").alias("even_sum"),
        F.coalesce(F.sum(F.when(~even, v)), F.lit(0)).cast("long").alias("odd_sum"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
    )


def tally_pairs(entries: DataFrame, col: str = "entry", sep: str = ":") -> DataFrame:
    """Parse ``name<sep>quantity`` entries; total quantity and occurrences per case-folded name."""
    raw = F.col(col)
    pos = F.instr(raw, sep)
    name = F.lower(strip_ws(F.when(pos > 0, F.substring(raw, F.lit(1), pos - 1)).otherwise(raw)))
    qty = lenient_int(F.when(pos > 0, F.expr(f"substring({col}, instr({col}, '{sep}') + {len(sep)})")))
    return entries.select(name.alias("name"), qty.alias("qty")).groupBy("name").agg(
        F.sum("qty").cast("long").alias("total_quantity"), F.count(F.lit(1)).alias("occurrences"))


def inventory_value(parts: DataFrame, min_stock: int = 20) -> DataFrame:
    """Parts with stock above ``min_stock``, valued at price times stock, largest first."""
    price, stock = F.col("p_retailprice"), F.col("p_size")
    return parts.where(price.isNotNull() & stock.isNotNull() & (stock > min_stock)).select(
        "p_partkey", "p_name", "p_retailprice", "p_size", (price * stock).alias("total_value"),
    ).orderBy(F.col("total_value").desc(), F.col("p_partkey").asc())


def describe_numeric(df: DataFrame, col: str, approx: bool = False, accuracy: int = 100_000) -> DataFrame:
    """count, mean, std, min, 25%, 50%, 75%, max of a column, one row per statistic.

    Exact quartiles interpolate linearly between order statistics and are
    computed over value ranges in parallel (``exact_quantiles``); approximate
    ones use a fixed-size sketch with rank error ``1/accuracy``.
    """
    v = F.col(col)
    moments = df.agg(
        F.count(v).cast("double").alias("count"),
        (F.sum(v).cast("double") / F.count(v)).alias("mean"),
        F.stddev_samp(v).cast("double").alias("std"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )
    if approx:
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        quartiles = df.agg(F.percentile_approx(v, probs, accuracy).alias("q")).select(
            *[F.col("q")[i].cast("double").alias(f"q{i}") for i in range(3)])
    else:
        quartiles = exact_quantiles(df, col, [0.25, 0.5, 0.75])
    stats = moments.crossJoin(quartiles)
    return stats.select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("statistic"), F.col(c).alias("value")) for name, c in [
            ("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
            ("25%", "q0"), ("50%", "q1"), ("75%", "q2"), ("max", "max")]]
    )).alias("s")).select("s.statistic", "s.value")


def column_info(df: DataFrame) -> DataFrame:
    """Per column, in table order: its type as Spark prints it, non-null count and table row count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"__c{i}")
                                                     for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                        F.col(f"__c{i}").alias("non_null_count"), F.lit(i).alias("ord"))
               for i, f in enumerate(fields)]
    return agg.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.data_type", "e.non_null_count", "row_count")


def sales_summary(lines: DataFrame, keys: tuple[str, ...] = ("l_returnflag", "l_linestatus"),
                  sales: str = "l_extendedprice", quantity: str = "l_quantity") -> DataFrame:
    """Totals, mean quantity, row count and sales per unit (a ratio of sums) per key group."""
    agg = lines.groupBy(*keys).agg(
        F.sum(sales).alias("total_sales"), F.avg(quantity).alias("avg_quantity"),
        F.count(F.lit(1)).alias("line_count"), F.sum(quantity).alias("total_quantity"))
    return agg.select(*keys, "total_sales", "avg_quantity", "line_count", "total_quantity",
                      F.when(F.col("total_quantity") != 0, F.col("total_sales") / F.col("total_quantity"))
                      .alias("sales_per_unit"))
