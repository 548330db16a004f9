"""Chat records with tool calls: linked to their results, ordered, validated, as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialize

#: JSON Schema types and the start of the names that Spark gives to such values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL|FLOAT)", "boolean": "BOOLEAN",
         "array": "ARRAY", "object": "OBJECT"}


def _value_faults(value: Column, schema: Mapping, path: str) -> Column:
    """Faults of a variant that stands at ``path`` in the arguments, under its part of the schema."""
    faults = []
    kind = F.schema_of_variant(value)
    if "type" in schema:
        fits = F.coalesce(kind.rlike("^" + TYPES[schema["type"]]), F.lit(False))
        faults.append(F.when(~fits, F.array(F.lit(f"type:{path}"))))
    if "enum" in schema:
        allowed = [json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False) for v in schema["enum"]]
        faults.append(F.when(~F.coalesce(F.to_json(value), F.lit("null")).isin(allowed), F.array(F.lit(f"enum:{path}"))))
    if "properties" in schema or "required" in schema:
        faults.append(F.when(kind.startswith("OBJECT"), _object_faults(value, schema, f"{path}." if path else "")))
    if "items" in schema:
        elements = F.try_variant_get(value, "$", "array<variant>")
        faults.append(F.array_distinct(F.flatten(F.transform(elements, lambda v: _value_faults(v, schema["items"], f"{path}[]")))))
    return F.flatten(F.array_compact(F.array(F.array().cast("array<string>"), *faults)))


def _object_faults(value: Column, schema: Mapping, prefix: str) -> Column:
    properties, required = schema.get("properties", {}), schema.get("required", [])
    keys = F.json_object_keys(F.to_json(value))
    known = F.array(*[F.lit(p) for p in properties]).cast("array<string>")
    faults = [F.transform(F.array_sort(F.array_except(keys, known)), lambda key: F.concat(F.lit(f"unexpected:{prefix}"), key))]
    for key in sorted({*properties, *required}):
        there = F.array_contains(keys, key)
        if key in required:
            faults.append(F.when(~there, F.array(F.lit(f"missing:{prefix}{key}"))))
        if properties.get(key):
            part = F.try_variant_get(value, f"$['{key}']", "variant")
            faults.append(F.when(there, _value_faults(part, properties[key], f"{prefix}{key}")))
    return F.flatten(F.array_compact(F.array(*faults)))


def argument_faults(name: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's arguments (JSON text) under its tool's schema; empty if nothing.

    ``schemas`` maps a tool's name to an object schema in JSON Schema's words ``type``, ``enum``,
    ``properties``, ``required`` and ``items``, nested to any depth. Faults are ``unknown_tool``,
    ``not_an_object``, and ``missing``, ``unexpected``, ``type`` or ``enum`` with the place after a
    colon, such as ``type:filter.tags[]``.
    """
    parsed = F.try_parse_json(arguments)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    found = F.when(F.lit(False), F.array().cast("array<string>"))
    for tool, schema in schemas.items():
        found = found.when((name == tool) & is_object, _object_faults(parsed, schema, ""))
        found = found.when(name == tool, F.array(F.lit("not_an_object")))
    return found.otherwise(F.array(F.lit("unknown_tool")))


def canonical_json(value: Column) -> Column:
    """JSON text without white space and with sorted keys, of JSON text; null if it cannot be parsed."""
    return F.to_json(F.try_parse_json(value))


def _depths(calls: DataFrame) -> DataFrame:
    """Add ``depth`` and ``at``: after all calls whose results a call refers to; null within a cycle.

    An argument ``"$<id>"`` refers to the result of that call. ``at`` is the
    latest turn among a call and all it depends on. Each pass settles the calls
    that depend on settled ones only, so there are as many passes as the longest
    chain has calls.
    """
    needs = materialize(
        calls.select("conv_id", "call_id", F.explode(F.array_distinct(
            F.regexp_extract_all("arguments", F.lit(r'"\$([^"\\]+)"'), F.lit(1)))).alias("needed"))
        .join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]), "needs")
    settled = materialize(calls.join(needs, ["conv_id", "call_id"], "left_anti")
                          .select("conv_id", "call_id", F.lit(0).alias("depth"), F.col("turn").alias("at")), "settled")
    done, depth = settled, 0
    waiting = needs.select("conv_id", "call_id").distinct()
    while not settled.isEmpty() and not waiting.isEmpty():
        depth += 1
        before = done.select("conv_id", F.col("call_id").alias("needed"), F.col("depth").alias("below"), F.col("at").alias("after"))
        ready = (needs.join(waiting, ["conv_id", "call_id"], "left_semi").join(before, ["conv_id", "needed"], "left")
                 .groupBy("conv_id", "call_id").agg(F.max("after").alias("after"), F.bool_and(F.col("below").isNotNull()).alias("all"))
                 .where("all"))
        settled = materialize(ready.join(calls.select("conv_id", "call_id", "turn"), ["conv_id", "call_id"])
                              .select("conv_id", "call_id", F.lit(depth).alias("depth"), F.greatest("turn", "after").alias("at")),
                              "settled")
        done = done.union(settled)
        waiting = materialize(waiting.join(settled, ["conv_id", "call_id"], "left_anti"), "waiting")
    return calls.join(done, ["conv_id", "call_id"], "left")


def format_tool_chats(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per message, tool call and tool result, in an order where results follow their calls.

    ``messages`` has ``conv_id, turn, role, text``, ``tool_calls`` (an array of
    ``id, name, arguments``) and, for role ``tool``, ``tool_call_id``. Returns
    ``conv_id, at, depth, turn, part, place, kind, call_id, status, faults,
    record``; sorting by the columns from ``conv_id`` to ``place`` gives the
    conversation. ``record`` is canonical JSON.

    ``status`` of a call is ``linked``, ``unanswered``, or ``cyclic`` when it
    waits for its own result; a result is ``linked``, or ``orphan`` when no call
    of the conversation has its id. Of calls that share an id the first one
    counts and the others are ``repeated``, as are further results of a call.
    Calls and results with a null id are unanswered and orphans. Rows with a
    null conversation are kept in one of their own. Extra columns are not read.
    """
    # The number of a row tells it from others with the same id and turn, equal ones included.
    rows = materialize(messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id",
                                       F.monotonically_increasing_id().alias("row")), "messages")
    # Within a struct a null id equals another one, so that joins keep the rows without an id together.
    rows = rows.withColumn("conv_id", F.struct("conv_id"))
    calls = rows.select("conv_id", "turn", "row", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id", "turn", "row", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"))
    results = rows.where("role = 'tool'").select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text", "row")
    order = F.struct("turn", "place", "name", "arguments", "row")
    first = materialize(calls.where("call_id is not null").groupBy("conv_id", "call_id")
                        .agg(F.min(order).alias("c"), F.count("*").alias("times")).select("conv_id", "call_id", "c.*", "times"), "calls")
    answers = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "text", "row")).alias("answer"))
    linked = materialize(_depths(first).join(answers.hint("shuffle_hash"), ["conv_id", "call_id"], "left"), "linked")

    def record(**fields: Column) -> Column:
        return F.to_json(F.struct(*[fields[name].alias(name) for name in sorted(fields)]), {"ignoreNullFields": "false"})

    def call_rows(df: DataFrame, status: Column, at: Column, depth: Column) -> DataFrame:
        text = record(arguments=F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("text")))),
                      id=F.col("call_id"), name=F.col("name"), role=F.lit("call"))
        return df.select("conv_id", at.alias("at"), depth.alias("depth"), "turn", F.lit(1).alias("part"), "place",
                         F.lit("call").alias("kind"), "call_id", status.alias("status"),
                         argument_faults(F.col("name"), F.col("arguments"), schemas).alias("faults"), text.alias("record"))

    def result_rows(df: DataFrame, status: str, at: str, depth: Column, turn: str, place: Column) -> DataFrame:
        return df.select("conv_id", F.col(at).alias("at"), depth.alias("depth"), F.col(turn).alias("turn"), F.lit(2).alias("part"),
                         place.alias("place"), F.lit("result").alias("kind"), "call_id", F.lit(status).alias("status"),
                         F.array().cast("array<string>").alias("faults"),
                         record(content=F.col("text"), id=F.col("call_id"), role=F.lit("tool")).alias("record"))

    plain = rows.where("role is null or role <> 'tool'").select(
        "conv_id", F.col("turn").alias("at"), F.lit(-1).alias("depth"), "turn", F.lit(0).alias("part"), F.lit(0).alias("place"),
        F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), F.lit("plain").alias("status"),
        F.array().cast("array<string>").alias("faults"), record(content=F.col("text"), role=F.col("role")).alias("record"))
    status = F.when(F.col("depth").isNull(), "cyclic").when(F.col("answer").isNull(), "unanswered").otherwise("linked")
    known = call_rows(linked, status, F.coalesce("at", "turn"), F.coalesce("depth", F.lit(0)))
    answered = result_rows(linked.where("answer is not null").withColumn("text", F.col("answer.text")).withColumn("at", F.coalesce("at", "turn")),
                           "linked", "at", F.coalesce("depth", F.lit(0)), "turn", F.col("place"))
    # Whatever the first call and its first answer leave over.
    again = calls.join(first.select("row", "place"), ["row", "place"], "left_anti")
    again = call_rows(again, F.when(F.col("call_id").isNull(), "unanswered").otherwise("repeated"), F.col("turn"), F.lit(0))
    unlinked = results.join(first.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
    orphans = result_rows(unlinked, "orphan", "turn", F.lit(0), "turn", F.lit(0))
    later = results.join(linked.select("conv_id", "call_id", F.col("answer.row").alias("answered")), ["conv_id", "call_id"])
    later = result_rows(later.where("row <> answered"), "repeated", "turn", F.lit(0), "turn", F.lit(0))
    out = plain.union(known).union(answered).union(again).union(orphans).union(later)
    return out.withColumn("conv_id", F.col("conv_id.conv_id"))
