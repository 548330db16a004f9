"""Customers who may be registered twice under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import lower_text, strip_ws
from ledgerlens.sources.tables import written

MOST_EDITS = 2


def _without_one(text: Column, first: Column) -> Column:
    """``text`` without one character, for each place from ``first`` on, and that place."""
    places = F.when(F.length(text) >= first, F.sequence(first, F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(
        F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)).alias("text"), i.alias("place")))


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of all that is left of it without one or two of its characters."""
    one = _without_one(text, F.lit(1))
    two = F.flatten(F.transform(one, lambda v: _without_one(v["text"], v["place"])))
    left = F.concat(F.array(text), F.transform(one, lambda v: v["text"]), F.transform(two, lambda v: v["text"]))
    return F.array_distinct(F.transform(left, lambda v: F.xxhash64(v)))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names at most two edits apart: ``name_a, name_b, name_distance``.

    ``names`` has one column ``name`` without repeats. Two names that near become equal once at
    most two characters are taken out of each, so an equality join on what is left finds
    every pair. How many names share a key depends on their length and alphabet, not on
    the number of customers.

    Names look small until they become hundreds of keys each, so the keys are always
    sorted and merged, never broadcast.
    """
    keyed = names.select("name", F.explode(shortened(F.col("name"))).alias("key"))
    a, b = keyed.withColumnRenamed("name", "name_a"), keyed.withColumnRenamed("name", "name_b")
    distance = F.levenshtein("name_a", "name_b")
    met = a.hint("merge").join(b, "key").where(F.col("name_a") < F.col("name_b"))
    return met.select("name_a", "name_b", distance.alias("name_distance")).where(F.col("name_distance") <= MOST_EDITS).distinct()


def similar_customers(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Pairs of people whose names are at most two edits apart and whose ages differ by at most a year.

    Returns ``user_id_a, user_id_b, name_distance, has_new``, the smaller id first; ``has_new``
    tells that one of them is among ``signups``. Case and outer white space of names do not
    count; people without a name or an age are left out. Both inputs hold one row per user id.

    Misspellings are looked up among distinct names only, and people meet on name and age.
    """
    name = lower_text(F.concat(strip_ws("first_name"), F.lit(" "), strip_ws("last_name"))).alias("name")
    people = users.select("user_id", name, "user_age", F.lit(False).alias("is_new")).union(
        signups.select("user_id", name, "user_age", F.lit(True))).where("user_age IS NOT NULL")
    people = written(people, "people")
    # Names are small but become hundreds of keys each, so their partitions must not be merged by size.
    partitions = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = people.select("name").repartition(partitions, "name").distinct()
    same = names.select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("name_distance"))
    a = people.select(F.col("user_id").alias("id_a"), F.col("name").alias("name_a"), F.col("is_new").alias("new_a"),
                      F.array(*[F.col("user_age") + d for d in (-1, 0, 1)]).alias("ages"))
    b = people.select(F.col("user_id").alias("id_b"), F.col("name").alias("name_b"), F.col("is_new").alias("new_b"),
                      F.col("user_age").alias("age"))
    pairs = same.union(similar_names(names)).join(a, "name_a").withColumn("age", F.explode("ages")).join(b, ["name_b", "age"])
    once = (F.col("name_a") != F.col("name_b")) & (F.col("id_a") != F.col("id_b")) | (F.col("id_a") < F.col("id_b"))
    return pairs.where(once).select(
        F.least("id_a", "id_b").alias("user_id_a"), F.greatest("id_a", "id_b").alias("user_id_b"), "name_distance",
        (F.col("new_a") | F.col("new_b")).alias("has_new"))
