"""Format chats with tool calls: each call with its result, in an order that training can rely on.

Calls and results may be logged late, twice or in the wrong order. They are
joined by call id, put in an order in which every call follows the calls whose
results it uses, checked against the tools' schemas and written as JSON with
sorted keys, so that equal turns are equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An argument of this form stands for the result of an earlier call.
REFERENCE = r'"\$result:([^"]*)"'

_TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def check_arguments(name: Column, arguments: Column, schemas: dict[str, dict[str, str]]) -> Column:
    """What is wrong with a call, or null: ``unknown tool``, ``not an object`` or the first bad parameter.

    ``schemas`` maps tools to parameters and their JSON types; a type that ends
    with ``?`` may be missing. Parameters that a schema lacks are wrong, and a
    reference to another call's result fits any type.
    """
    parsed = F.try_parse_json(F.to_json(F.try_parse_json(arguments)))  # 1.0 becomes 1, an integer
    problem = F.lit("unknown tool")
    for tool, parameters in schemas.items():
        known = F.array(*[F.lit(p) for p in parameters]) if parameters else F.array().cast("array<string>")
        extra = F.element_at(F.sort_array(F.array_except(F.json_object_keys(arguments), known)), 1)
        bad = F.when(F.size(F.array_except(F.json_object_keys(arguments), known)) > 0, extra)
        for parameter, kind in parameters.items():
            value = F.try_variant_get(parsed, f"$['{parameter}']", "variant")
            type_name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
            refers = F.to_json(value).rlike(f"^{REFERENCE}$")
            missing = value.isNull() | (type_name == "VOID")
            wrong = F.when(missing, F.lit(not kind.endswith("?"))).otherwise(~type_name.isin(_TYPES[kind.rstrip("?")]) & ~refers)
            bad = F.when(wrong, F.lit(parameter)).otherwise(bad)
        problem = F.when(name == tool, bad).otherwise(problem)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    return F.when(~is_object, F.lit("not an object")).otherwise(problem)


def _ordered(calls: DataFrame) -> DataFrame:
    """``calls`` with ``place`` and ``level``: sorted by them, every call follows those that it refers to.

    ``place`` is the call's own turn, or that of a later call whose result it
    uses; ``level`` orders calls that share a place. Calls that refer to a
    missing call, or to each other in a circle, get null, and so does what
    uses the latter.

    Calls are usually logged after those that they use, and are in order as
    they stand. Only from a chat's first call on that uses a later one are
    places found in rounds, one for each link of a chain of calls.
    """
    refers = (calls.select("conv_id", "call_id", "turn", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needs"))
              .join(calls.select("conv_id", F.col("call_id").alias("needs"), F.col("turn").alias("needs_turn")), ["conv_id", "needs"], "left")
              .checkpoint())
    lost = refers.where("needs_turn is null").select("conv_id", "call_id").distinct().withColumn("lost", F.lit(True))
    late = refers.where("needs_turn >= turn").groupBy("conv_id").agg(F.min("turn").alias("first_late")).checkpoint()
    in_order = F.col("first_late").isNull() | (F.col("turn") < F.col("first_late"))
    own = [F.col("turn").alias("place"), F.lit(0).alias("level")]
    if not late.limit(1).count():
        return calls.join(lost, ["conv_id", "call_id"], "left").select(*calls.columns, *[F.when(F.col("lost").isNull(), c).alias(n) for c, n in zip(own, ("place", "level"), strict=True)])
    chats = calls.select("conv_id", "call_id", "turn").join(late, "conv_id")  # those with a call before what it uses
    needs = refers.where("needs_turn is not null").join(late, "conv_id").where(~in_order).select("conv_id", "call_id", "turn", "needs").checkpoint()
    free = chats.join(needs.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
    placed = free.select("conv_id", "call_id", *own).checkpoint()
    while needs.limit(1).count():
        before = placed.select("conv_id", F.col("call_id").alias("needs"), F.struct("place", "level").alias("last"))
        ready = (needs.join(before, ["conv_id", "needs"], "left").groupBy("conv_id", "call_id", "turn")
                 .agg(F.max("last").alias("last"), F.count_if(F.col("last").isNull()).alias("open")).where("open = 0")
                 .select("conv_id", "call_id", F.greatest("turn", "last.place").alias("place"),
                         F.when(F.col("last.place") >= F.col("turn"), F.col("last.level") + 1).otherwise(0).alias("level"))
                 .checkpoint())
        if not ready.limit(1).count():
            break
        placed = placed.unionByName(ready).checkpoint()
        needs = needs.join(ready.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti").checkpoint()
    found = (calls.join(late, "conv_id", "left").join(placed, ["conv_id", "call_id"], "left").join(lost, ["conv_id", "call_id"], "left"))
    known = F.col("lost").isNull()
    return found.select(*calls.columns, *[F.when(known, F.when(F.col("first_late").isNull(), c).otherwise(F.col(n))).alias(n) for c, n in zip(own, ("place", "level"), strict=True)])


def format_tool_chats(messages: DataFrame, schemas: dict[str, dict[str, str]]) -> DataFrame:
    """One row per turn to train on, as canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (structs of ``id``, ``name`` and ``arguments`` as JSON text) and
    ``tool_call_id``, which names the call that a message of role ``tool``
    answers. Returns ``conv_id``, the sort columns ``place``, ``level``,
    ``turn`` and ``nr``, ``call_id``, ``problem`` and ``json``.

    Every other message is a row of its own, calls follow with ``nr`` from 1,
    and each carries its result. Of calls or results that share an id within a
    chat, the earliest counts, and a repeated message counts once. ``problem``
    names what is wrong: see ``check_arguments``, ``circular or missing
    reference``, ``no result``, or ``no call`` for a result without one. No
    chat is gathered in one place, however long it is.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id").distinct()
    calls = (messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("nr", "call")).where("call.id is not null")
             .groupBy("conv_id", F.col("call.id").alias("call_id")).agg(F.min(F.struct("turn", "nr", "call")).alias("c"))
             .select("conv_id", "call_id", "c.turn", (F.col("c.nr") + 1).alias("nr"), "c.call.name", "c.call.arguments"))
    results = (messages.where("role = 'tool'").groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
               .agg(F.min(F.struct("turn", "text")).alias("r")).select("conv_id", "call_id", F.col("r.turn").alias("_turn"), F.col("r.text").alias("result")))
    linked = _ordered(calls).join(results, ["conv_id", "call_id"], "full")
    problem = (F.when(F.col("turn").isNull(), F.lit("no call")).otherwise(F.coalesce(
        check_arguments(F.col("name"), F.col("arguments"), schemas),
        F.when(F.col("place").isNull(), F.lit("circular or missing reference")), F.when(F.col("_turn").isNull(), F.lit("no result")))))
    call_json = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    tools = linked.select("conv_id", F.coalesce("place", "turn", "_turn").alias("place"), F.coalesce("level", F.lit(0)).alias("level"),
                          F.coalesce("turn", "_turn").alias("turn"), F.coalesce("nr", F.lit(1)).alias("nr"), "call_id", problem.alias("problem"), call_json.alias("json"))
    said = messages.where("role is null or role != 'tool'").select(
        "conv_id", F.col("turn").alias("place"), F.lit(0).alias("level"), "turn", F.lit(0).alias("nr"), F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("string").alias("problem"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"))
    return said.unionByName(tools)
