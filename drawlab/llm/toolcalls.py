"""Chat formatting with linked tool calls, in DataFrame functions only.

Calls meet their results by a hash join on the conversation and the identifier.
Calls are ordered topologically: one that names other calls' results comes after
them.  Arguments are validated against the tools' schemas, and every message is
serialised as canonical JSON: keys sorted, no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.llm.scratch import Scratch

#: How the type of a JSON value is called in a schema.
TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "DOUBLE": "number", "FLOAT": "number", "VOID": "null"}


def canonical_json(text: Column) -> Column:
    """The same JSON value with sorted keys and no white space; null if it is none."""
    return F.to_json(F.try_parse_json(text))


def _kind(value: Column) -> Column:
    """The schema type of a JSON value."""
    name = F.schema_of_variant(value)
    out = F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name.startswith("DECIMAL"), "number")
    for spark_name, kind in TYPES.items():
        out = out.when(name == spark_name, kind)
    return out


def _steps(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """Calls with ``step``: 0 if they need no other call's result, else one more
    than the greatest of those they need; null in and behind a cycle."""
    needs = scratch.table("needs", calls.select("conv_id", "call_id", F.explode("needs").alias("needed")).distinct().join(
        calls.select("conv_id", F.col("call_id").alias("needed")).distinct(), ["conv_id", "needed"]))
    waiting = needs.select("conv_id", "call_id").distinct()
    known = scratch.table("step-0", calls.select("conv_id", "call_id").distinct().join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0)))
    parts, turn, open_ = [known], 0, waiting
    while not open_.isEmpty():
        before = parts[0]
        for part in parts[1:]:
            before = before.union(part)
        ready = needs.join(open_, ["conv_id", "call_id"], "left_semi").join(before.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
        ready = ready.groupBy("conv_id", "call_id").agg(F.max("step").alias("step"), F.count("*").alias("all"), F.count("step").alias("done"))
        turn += 1
        now = scratch.table(f"step-{turn}", ready.where("done = all").selectExpr("conv_id", "call_id", "step + 1 as step"))
        if now.isEmpty():
            break
        parts.append(now)
        open_ = scratch.table(f"open-{turn}", open_.join(now, ["conv_id", "call_id"], "left_anti"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Link and serialise tool calls.

    ``calls(conv_id, turn, call_id, tool, arguments, needs)`` has the arguments as
    JSON text and the identifiers of the calls whose results they use;
    ``results(conv_id, call_id, content)``; ``schemas(tool, parameter, type,
    required)`` describes each tool's arguments in JSON Schema's type names.

    Returns a row for each call and for each result without a call: ``conv_id,
    turn, step, call_id, status, message``.  Sorting a conversation by ``step``,
    ``turn`` and ``call_id`` is a topological order.  ``status`` is the first
    that applies: ``no call``, ``cycle``, ``unknown tool``, ``bad json``
    (arguments that are no JSON object), ``missing argument``, ``unknown
    argument``, ``wrong type``, ``no result``, else ``ok``.  Integers pass as
    numbers.  ``message`` holds the call and its result as canonical JSON, with
    arguments that are no JSON as text.

    Repeated calls or results of one identifier count once, the least content
    first.  Null identifiers and conversations link with nothing and are dropped.
    Needed calls that do not exist are passed over.
    """
    scratch = Scratch(calls.sparkSession, "tool-calls")
    known = ["conv_id", "call_id"]
    calls = calls.select("conv_id", "call_id", F.struct("turn", "tool", "arguments", F.array_sort(F.coalesce("needs", F.array().cast("array<string>"))).alias("needs")).alias("call"))
    calls = scratch.table("calls", calls.dropna(subset=known).groupBy(*known).agg(F.min("call").alias("call")).select(*known, "call.*"))
    results = results.dropna(subset=known).groupBy(*known).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    tools = schemas.groupBy("tool").agg(F.map_from_entries(F.array_distinct(F.collect_list(F.struct("parameter", "type")))).alias("types"),
                                        F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("required"))

    linked = calls.withColumn("called", F.lit(True)).join(results, known, "full").join(_steps(calls, scratch), known, "left").join(tools, "tool", "left")
    value = F.try_parse_json("arguments")
    linked = linked.withColumn("given", F.when(_kind(value) == "object", F.try_variant_get(value, "$", "map<string,variant>")))
    names = F.map_keys("given")
    fits = lambda name, value: (F.element_at("types", name) == _kind(value)) | ((F.element_at("types", name) == "number") & (_kind(value) == "integer"))
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("step").isNull(), "cycle")
        .when(F.col("types").isNull(), "unknown tool")
        .when(F.col("given").isNull(), "bad json")
        .when(F.size(F.array_except("required", names)) > 0, "missing argument")
        .when(F.size(F.array_except(names, F.map_keys("types"))) > 0, "unknown argument")
        .when(F.size(F.map_filter("given", lambda name, value: ~F.coalesce(fits(name, value), F.lit(False)))) > 0, "wrong type")
        .when(F.col("answered").isNull(), "no result")
        .otherwise("ok")
    )
    quoted = lambda c: F.coalesce(F.to_json(F.to_variant_object(F.struct(c.alias("v")))), F.lit("{}"))
    text = lambda c: F.regexp_replace(quoted(c), r'(?s)^\{"v":(.*)\}$', "$1")
    message = F.concat(
        F.lit('{"arguments":'), F.coalesce(canonical_json(F.col("arguments")), text(F.col("arguments"))),
        F.lit(',"content":'), text(F.col("content")), F.lit(',"id":'), text(F.col("call_id")), F.lit(',"name":'), text(F.col("tool")), F.lit("}"),
    )
    return linked.select("conv_id", "turn", "step", "call_id", status.alias("status"), message.alias("message"))
