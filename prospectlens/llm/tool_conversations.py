"""Conversations with tool calls as canonical JSON lines, each call linked to its result.

Calls and results meet by a hash join on conversation and call id.  A call whose arguments
hold ``{{other id}}`` uses the result of that call and is placed after it.  Arguments are
checked against the tool's fields.  Every message, call and result is a row of its own
with its place in the conversation, so a conversation of any length stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REFERENCE = r"\{\{([^{}]+)\}\}"


def json_type(value: Column) -> Column:
    """JSON schema's name of a variant's type."""
    name = F.schema_of_variant(value)
    return (F.when(name == "STRING", "string").when(name == "BIGINT", "integer").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object").otherwise("number"))


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and no spaces; whole numbers have no decimal point.  Null if it is no JSON.

    Strings are matched whole, so nothing in them changes.
    """
    return F.regexp_replace(F.to_json(F.try_parse_json(text)), r'("(?:[^"\\]++|\\.)*+")|(?<=[\[:,])(-?[0-9]+)\.0(?=[,\]}]|$)', "$1$2")


def argument_problems(arguments: Column, fields: Column) -> Column:
    """What is wrong with a call's arguments: names of the fields, each with what is amiss; empty if all is well.

    ``fields`` is the tool's array of (field, type, required), null for an unknown tool.
    """
    given = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, value: json_type(value))
    fits = lambda x: (given[x["field"]] == x["type"]) | ((x["type"] == "number") & (given[x["field"]] == "integer"))
    missing = F.transform(F.filter(fields, lambda x: x["required"] & ~F.map_contains_key(given, x["field"])), lambda x: F.concat(x["field"], F.lit(": missing")))
    wrong = F.transform(F.filter(fields, lambda x: F.map_contains_key(given, x["field"]) & ~fits(x)), lambda x: F.concat(x["field"], F.lit(": not "), x["type"]))
    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(fields, lambda x: x["field"])), lambda x: F.concat(x, F.lit(": unknown")))
    found = F.array_sort(F.concat(missing, wrong, unknown))
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(arguments)).startswith("OBJECT"), F.lit(False))
    return F.when(fields.isNull(), F.array(F.lit("unknown tool"))).when(~is_object, F.array(F.lit("arguments are no JSON object"))).otherwise(found)


def with_latest_call(uses: DataFrame, calls: DataFrame) -> DataFrame:
    """``uses`` of call ids (conv_id, id, turn and others) with nth: which call of that id is the latest by then, 0 for none."""
    told = uses.select("conv_id", "id", "turn", F.struct(*uses.columns).alias("use"))
    both = told.unionByName(calls.select("conv_id", "id", "turn"), allowMissingColumns=True)
    so_far = F.count(F.when(F.col("use").isNull(), 1)).over(Window.partitionBy("conv_id", "id").orderBy("turn"))
    return both.select("use", so_far.alias("latest")).where(F.col("use").isNotNull()).select("use.*", "latest")


def call_depths(calls: DataFrame) -> DataFrame:
    """conv_id, id, nth and depth: 0 for a call that uses no other's result, else one more than the deepest it uses.

    ``nth`` tells calls of one id apart; the latest one by then is used.  Calls that use an id not in the
    conversation or only in later turns, or each other in a circle, get no row.  There are as many turns as the longest
    chain of calls.
    """
    key = ["conv_id", "id", "nth"]
    needs = calls.select(*key, "turn", F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1)).alias("needs"))
    needs = needs.withColumn("needs", F.coalesce("needs", F.array().cast("array<string>")))
    uses = needs.select("conv_id", "turn", F.col("id").alias("user"), "nth", F.size("needs").alias("n"), F.explode("needs").alias("id"))
    before = F.when(F.col("user") == F.col("id"), F.col("nth") - 1).otherwise(F.col("latest"))
    links = with_latest_call(uses, calls).select("conv_id", F.col("user").alias("id"), "nth", "n", F.col("id").alias("needed"), before.alias("needed_nth")).checkpoint()
    placed = needs.where(F.size("needs") == 0).select(*key, F.lit(0).alias("depth")).checkpoint()
    newest = links.limit(1).count()
    while newest:
        known = links.join(placed.withColumnsRenamed({"id": "needed", "nth": "needed_nth"}), ["conv_id", "needed", "needed_nth"]).groupBy(*key).agg(
            F.max("n").alias("n"), F.count("*").alias("found"), (F.max("depth") + 1).alias("depth"))
        added = known.where("found = n").join(placed, key, "left_anti").select(*key, "depth").checkpoint()
        newest = added.limit(1).count()
        placed = placed.unionByName(added)
    return placed


def format_tool_conversations(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line for each message, tool call and tool result, with its place and problems.

    ``messages`` has conv_id, turn, role, text, tool_calls (array of id, name, arguments as JSON text) and
    tool_call_id (on results); ``tools`` has tool, field, type and required, a row for each field.  Returns
    conv_id, turn, depth, call_id, part (0 message, 1 call, 2 result), problems and line; sorted by the first
    five, a conversation is in order, with results right after their calls.  JSON keys are sorted and
    without spaces, and whole numbers without a decimal point.

    Every call and result is kept.  A result belongs to the latest call of its id up to its turn.  Repeated and
    missing ids, a result without call, a call without result, and a call that needs a missing one have
    that problem.  Null texts
    are left out of the line; repeated messages are kept; other columns are ignored.
    """
    only_calls = F.coalesce((F.col("role") == "assistant") & (F.size("tool_calls") > 0), F.lit(False))
    says = F.col("text").isNotNull() | (F.col("role").isNotNull() & ~only_calls)
    plain = messages.where(~F.coalesce(F.col("role") == "tool", F.lit(False)) & says)
    plain = plain.select("conv_id", "turn", F.lit(-1).alias("depth"), F.lit("").alias("call_id"), F.lit(0).alias("part"),
                         F.array().cast("array<string>").alias("problems"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("line"))

    identified = F.col("conv_id").isNotNull() & F.col("id").isNotNull()
    key = ["conv_id", "id", "nth"]
    calls = messages.select("conv_id", "turn", F.inline("tool_calls"))
    known = calls.where(identified).withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "id").orderBy("turn", "name", "arguments"))).checkpoint()
    results = messages.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("id"), "turn", F.coalesce("text", F.lit("")).alias("result"))
    answers = F.array_sort(F.collect_list(F.struct("turn", "result"))).alias("results")
    answered = with_latest_call(results.where(identified), known).withColumnRenamed("latest", "nth").groupBy(*key).agg(answers)
    fields = tools.groupBy(F.col("tool").alias("name")).agg(F.collect_list(F.struct("field", "type", "required")).alias("fields"))

    def checked(rows: DataFrame) -> DataFrame:
        return rows.join(fields, "name", "left").withColumns({"problems": argument_problems(F.col("arguments"), F.col("fields")), "called": F.lit(True)}).drop("fields")

    linked = checked(known).join(call_depths(known), key, "left").hint("shuffle_hash").join(answered, key, "full")
    # Without an id or a conversation there is nothing to link by.
    unlinked = checked(calls.where(~identified)).unionByName(results.where(~identified).select("conv_id", "id", F.array(F.struct("turn", "result")).alias("results")), True)
    linked = linked.unionByName(unlinked, True)

    has_call, has_result = F.col("called").isNotNull(), F.col("results").isNotNull()
    problem = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(F.coalesce("problems", F.array().cast("array<string>")), problem(F.col("conv_id").isNull(), "no conversation"), problem(F.col("id").isNull(), "no id"),
                        problem(has_call & (F.col("nth") > 1), "repeated id"), problem(identified & ~has_call, "no call"), problem(identified & has_call & ~has_result, "no result"),
                        problem(identified & has_call & F.col("depth").isNull(), "needs a call that cannot come before"))
    arguments = F.coalesce(canonical_json(F.col("arguments")), F.to_json(F.struct("arguments")))
    quoted = lambda x: F.when(x.isNull(), "null").otherwise(F.regexp_extract(F.to_json(F.struct(x.alias("x"))), r'(?s)^\{"x":(.*)\}$', 1))
    call_line = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"id":'), quoted(F.col("id")), F.lit(',"name":'), quoted(F.coalesce("name", F.lit(""))), F.lit(',"role":"assistant"}'))
    result_line = lambda x: F.to_json(F.struct(x["result"].alias("content"), F.col("id"), F.lit("tool").alias("role")))
    line = lambda part, turn, problems, text: F.struct(F.lit(part).alias("part"), turn.alias("turn"), problems.alias("problems"), text.alias("line"))
    given = F.array(line(1, F.col("turn"), F.col("found"), call_line))
    answers = F.transform("results", lambda x, i: line(2, F.when(has_call, F.col("turn")).otherwise(x["turn"]), F.concat("found", problem(i > 0, "repeated result")), result_line(x)))
    lines = F.when(has_call & has_result, F.concat(given, answers)).when(has_call, given).otherwise(answers)
    linked = linked.withColumn("found", problems).select("conv_id", F.coalesce("depth", F.lit(2**31 - 1)).alias("depth"), F.col("id").alias("call_id"), F.inline(lines))
    return plain.unionByName(linked.select(plain.columns))
