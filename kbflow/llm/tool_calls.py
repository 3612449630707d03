"""Linking tool calls of conversations to their results.

Calls and results meet by identifier, calls are ordered so that each comes
after those it builds on, arguments are checked against the tools' parameters,
and each call is written as canonical JSON: sorted keys, no white space.  All
of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.llm.shared import keep

_KEY = ["conv_id", "call_id"]

#: JSON type of a value whose variant type is ``kind``.
_JSON_TYPE = """CASE WHEN kind = 'STRING' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean'
    WHEN kind = 'BIGINT' THEN 'integer' WHEN kind = 'DOUBLE' OR kind LIKE 'DECIMAL%' THEN 'number'
    WHEN kind LIKE 'ARRAY%' THEN 'array' WHEN kind LIKE 'OBJECT%' THEN 'object' ELSE 'null' END"""


def _levels(calls: DataFrame) -> DataFrame:
    """Longest chain of calls before each call: ``conv_id, call_id, level``; none for calls in a cycle.

    Every round settles the calls that wait for nothing any more, so there are
    as many rounds as the longest chain has calls.
    """
    ids = calls.select(*_KEY)
    waits = (calls.select(*_KEY, F.explode("after").alias("parent")).distinct()
             .join(ids.withColumnRenamed("call_id", "parent"), ["conv_id", "parent"], "left_semi"))
    waits = keep(waits, "waits")
    settled = keep(ids.join(waits, _KEY, "left_anti").withColumn("level", F.lit(0)), "settled")
    levels, level = settled, 0
    while not waits.isEmpty():
        level += 1
        left = keep(waits.join(settled.select("conv_id", F.col("call_id").alias("parent")),
                               ["conv_id", "parent"], "left_anti"), "waits")
        settled = keep(waits.select(*_KEY).distinct().join(left, _KEY, "left_anti")
                       .withColumn("level", F.lit(level)), "settled")
        if settled.isEmpty():
            break
        levels, waits = levels.union(settled), left
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call or result identifier of a conversation, in an order that respects dependencies.

    ``calls``: ``conv_id, turn, call_id, tool, arguments`` (JSON text) and
    ``after`` (array of the call ids it builds on).  ``results``: ``conv_id,
    turn, call_id, content``.  ``parameters``: ``tool, parameter, type``
    (string, integer, number, boolean, array, object) and ``required``.

    Returns ``conv_id, call_id, turn, tool, level`` (length of the longest
    chain of calls before it), ``status`` (``linked``, ``no result``, ``no
    call``), ``n_calls, n_results``, ``problems`` (sorted array) and ``json``.
    Rows are sorted by conversation, level, turn and id.

    Of calls or results that repeat an identifier the one of the earliest
    turn counts (ties: smallest text).  Calls in a cycle have no level and
    come first.  Rows without ``conv_id`` or ``call_id`` cannot be linked and
    are left out.  Arguments that are null or no JSON object are a problem, as
    are unknown tools, unknown or missing parameters and wrong types; an
    integer may stand for a number.
    """
    named = "conv_id is not null and call_id is not null"
    calls = keep(calls.filter(named).groupBy(*_KEY).agg(
        F.count("*").alias("n_calls"),
        F.min(F.struct("turn", "tool", "arguments", F.sort_array(F.coalesce("after", F.array())).alias("after")))
        .alias("call")).select(*_KEY, "n_calls", "call.*"), "calls")
    results = results.filter(named).groupBy(*_KEY).agg(
        F.count("*").alias("n_results"), F.min(F.struct("turn", "content")).alias("result"))

    tools = parameters.filter("parameter is not null").groupBy("tool").agg(
        F.collect_set(F.struct("parameter", "type", "required")).alias("parameters"))
    given = (calls.select(*_KEY, "tool", F.expr("try_parse_json(arguments)").alias("value"))
             .withColumn("is_object", F.coalesce(F.expr("schema_of_variant(value) LIKE 'OBJECT%'"), F.lit(False)))
             .join(tools, "tool", "left"))
    fields = (given.filter("is_object")
              .select(*_KEY, "parameters", F.expr("try_variant_get(value, '$', 'map<string,variant>')").alias("fields"))
              .select(*_KEY, "parameters", F.map_keys("fields").alias("names"),
                      F.expr("transform(map_values(fields), v -> schema_of_variant(v))").alias("kinds"))
              .withColumn("types", F.expr(f"map_from_arrays(names, transform(kinds, kind -> {_JSON_TYPE}))")))
    checked = fields.select(*_KEY, F.expr("""concat(
        transform(array_except(names, transform(parameters, p -> p.parameter)), n -> concat('unknown parameter ', n)),
        transform(filter(parameters, p -> p.required AND types[p.parameter] IS NULL),
                  p -> concat('missing parameter ', p.parameter)),
        transform(filter(parameters, p -> types[p.parameter] IS NOT NULL AND types[p.parameter] != p.type
                                          AND NOT (types[p.parameter] = 'integer' AND p.type = 'number')),
                  p -> concat('wrong type of ', p.parameter)))""").alias("found"))
    problems = given.join(checked, _KEY, "left").select(
        *_KEY, F.expr("to_json(value)").alias("canonical"),
        F.when(~F.col("is_object"), F.array(F.lit("arguments are no JSON object")))
        .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .otherwise(F.sort_array("found")).alias("problems"))

    linked = (calls.drop("arguments", "after").join(problems, _KEY).join(_levels(calls), _KEY, "left")
              .join(results, _KEY, "full_outer"))
    text = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"),
                              F.col("result.content").alias("result")))
    return linked.select(
        *_KEY, F.coalesce("turn", "result.turn").alias("turn"), "tool", "level",
        F.when(F.col("n_calls").isNull(), "no call").when(F.col("n_results").isNull(), "no result")
        .otherwise("linked").alias("status"),
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"), F.coalesce("n_results", F.lit(0)).alias("n_results"),
        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
        # "arguments" sorts before "id", "name" and "result".
        F.concat(F.lit('{"arguments":'), F.coalesce("canonical", F.lit("null")), F.lit(","),
                 F.substring(text, 2, 2**31 - 1)).alias("json"),
    ).orderBy("conv_id", F.col("level").asc_nulls_first(), "turn", "call_id")
