"""Tool calls and their results, linked, ordered, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored

#: JSON schema types and the beginnings of the types that Spark reports for such values.
VALUE_TYPES = {
    "string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"),
    "boolean": ("BOOLEAN",), "array": ("ARRAY",), "object": ("OBJECT",), "null": ("VOID",),
}
KEY = ["conv_id", "call_id"]


def _argument_problems(arguments: Column) -> Column:
    """What is wrong with parsed arguments, given the tool's `required` names and `types` by name."""
    known_types = F.create_map(*[x for name, starts in VALUE_TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, starts)))])
    values = F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments).try_cast("map<string,variant>")
    missing = F.transform(F.array_except("required", F.map_keys(values)), lambda k: F.concat(F.lit("missing argument "), k))
    wrong = F.transform(F.filter(F.map_entries(values), lambda e: ~F.coalesce(
        F.exists(known_types[F.col("types")[e["key"]]], lambda start: F.schema_of_variant(e["value"]).startswith(start)), F.lit(False))),
        lambda e: F.concat(F.when(F.col("types")[e["key"]].isNull(), "unknown argument ").otherwise("wrong type of "), e["key"]))
    return (F.when(F.col("types").isNull(), F.array(F.lit("unknown tool")))
            .when(values.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.concat(missing, wrong)))


def _chains(nodes: DataFrame) -> DataFrame:
    """For each call the next one up its chain that does not wait for exactly one call, the steps to it, and what it waits for.

    Each round doubles the steps that every call looks ahead, so a chain takes as many rounds as
    its length has binary digits. `n_needs` stays null where a chain runs into a circle.
    """
    one = F.col("n_needs") == 1
    chains = nodes.select(*KEY, F.when(one, F.col("first")).otherwise(F.col("call_id")).alias("up"), one.cast("long").alias("steps"), F.when(~one, F.col("n_needs")).alias("n_needs"))
    longest, reach = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0, 1
    while reach <= longest and not chains.where("n_needs is null").isEmpty():
        ahead = chains.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("n_needs").alias("kind"))
        chains = stored(chains.join(ahead, ["conv_id", "up"]).select(*KEY, F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("kind").alias("n_needs")))
        reach *= 2
    return chains


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of calls, each after the calls it depends on. Calls on or behind a circle are left out.

    Calls that wait for one other call form chains, which are passed in a few steps. Only calls that
    wait for several are ordered round by round, and each round reads those that the last one settled.
    """
    keys = calls.select(*KEY).distinct()
    needs = stored(calls.select(*KEY, F.explode("after").alias("first")).distinct()
                   .join(keys.select("conv_id", F.col("call_id").alias("first")), ["conv_id", "first"]))
    counted = needs.groupBy(*KEY).agg(F.count("*").alias("n_needs"), F.min("first").alias("first"))
    chains = _chains(stored(keys.join(counted, KEY, "left").na.fill(0, ["n_needs"])))
    ends = chains.where("n_needs is not null")
    joins = ends.where("n_needs > 1 and steps = 0").select("conv_id", F.col("call_id").alias("up"), "n_needs", F.lit(0).cast("long").alias("level"), F.lit(0).alias("round"))
    if not joins.isEmpty():
        # What each such call waits for, as the end of a chain and the steps from there.
        waits = needs.join(joins.select("conv_id", F.col("up").alias("call_id")), KEY).join(
            ends.select("conv_id", F.col("call_id").alias("first"), "up", "steps", (F.col("n_needs") == 0).alias("free")), ["conv_id", "first"])
        waits = stored(waits.select(*KEY, "up", "free", (F.col("steps") + 1).alias("steps")))
        told, number = waits.where("free").withColumn("level", F.lit(0)), 1
        while True:
            news = told.groupBy("conv_id", F.col("call_id").alias("up")).agg(F.count("*").alias("met"), F.max(F.col("level") + F.col("steps")).alias("least"))
            left = F.col("n_needs") - F.coalesce("met", F.lit(0))
            joins = stored(joins.join(news, ["conv_id", "up"], "left").select(
                "conv_id", "up", left.alias("n_needs"), F.greatest("level", "least").alias("level"),
                F.when((F.col("n_needs") > 0) & (left == 0), number).otherwise(F.col("round")).alias("round")))
            settled = joins.where(F.col("round") == number)
            if settled.isEmpty():
                break
            told, number = waits.where("not free").join(settled.select("conv_id", "up", "level"), ["conv_id", "up"]), number + 1
    settled = joins.where("n_needs = 0").select("conv_id", "up", "level")
    return (ends.join(settled, ["conv_id", "up"], "left").where("n_needs = 0 or level is not null")
            .select(*KEY, (F.coalesce("level", F.lit(0)) + F.col("steps")).alias("level")))


def tool_messages(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Write each tool call and each tool result as a training message.

    calls: conv_id, turn, call_id, name, arguments (JSON text), after (ids of calls of the same
    conversation whose results the arguments use). results: conv_id, turn, call_id, content.
    tools: name, required (array of argument names), types (map from argument name to a JSON
    schema type), one row per tool. Other columns are ignored.

    Returns one row per call and per result: conv_id, step, turn, call_id, role, message and
    problems. Sorting a conversation by step puts every call behind the results it uses and every
    result behind its call. step is null where calls wait for each other in a circle or a result has
    no call. `message` is JSON with sorted keys, no optional spaces and plain numbers; arguments that
    are no JSON stay text. `problems` is empty for a sound row and otherwise names each fault: an
    unknown tool, bad arguments, a missing or repeated partner, a circle.

    Nulls never match: a row without conversation or id has no partner. Repeated rows stay, marked
    as repeated. Ids of `after` that no call has are ignored. Empty tables give an empty result.
    """
    levels = _levels(calls)
    call_counts = calls.groupBy(*KEY).agg(F.count("*").alias("n_calls"))
    result_counts = results.groupBy(*KEY).agg(F.count("*").alias("n_results"))

    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    none = F.array().cast("array<string>")
    said = lambda condition, words: F.when(condition, F.array(F.lit(words))).otherwise(none)
    tools = tools.select("name", F.coalesce("required", none).alias("required"), F.coalesce("types", F.create_map().cast("map<string,string>")).alias("types")).dropDuplicates(["name"])
    asked = (calls.select(*KEY, "turn", "name", arguments.alias("arguments"))
             .join(call_counts, KEY, "left").join(result_counts, KEY, "left").join(levels, KEY, "left").join(tools, "name", "left"))
    asked = asked.select(
        "conv_id", (F.col("level") * 2).alias("step"), "turn", "call_id", F.lit("assistant").alias("role"),
        F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.lit("assistant").alias("role")), {"ignoreNullFields": "false"}).alias("message"),
        F.concat(_argument_problems(F.col("arguments")), said(F.col("n_results").isNull(), "no result"),
                 said(F.col("n_calls") > 1, "repeated call id"), said(F.col("level").isNull() & F.col("n_calls").isNotNull(), "circular order")).alias("problems"))
    answered = (results.select(*KEY, "turn", "content")
                .join(call_counts, KEY, "left").join(result_counts, KEY, "left").join(levels, KEY, "left"))
    answered = answered.select(
        "conv_id", (F.col("level") * 2 + 1).alias("step"), "turn", "call_id", F.lit("tool").alias("role"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")), {"ignoreNullFields": "false"}).alias("message"),
        F.concat(said(F.col("n_calls").isNull(), "no call"), said(F.col("n_results") > 1, "repeated result")).alias("problems"))
    return asked.unionByName(answered)
