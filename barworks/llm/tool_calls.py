"""Link tool calls in chat logs with their results, order them, check them, and write them as JSON.

Calls and results meet by conversation and call identifier. A call may use results of other calls,
written in its arguments as {"$result": "call id"}; it is ordered after them. Arguments are checked
against the tool's schema, and every linked call becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.numbering import PLACE, running_total, sorted_places, with_place
from barworks.session import write_table

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys and no spaces, equal for equal values."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def references(value) -> list[str]:
    """Identifiers of the calls whose results a value uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return [str(value["$result"])]
        value = list(value.values())
    return [found for item in value for found in references(item)] if isinstance(value, list) else []


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """What is wrong with a value; a reference to a result fits everywhere.

    Knows type, enum, minimum, maximum, required, properties, additionalProperties and items.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at} is not of type {kind}"]
    errors = [f"{at} is not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        errors += [f"{at} is below {schema['minimum']}"] if value < schema.get("minimum", value) else []
        errors += [f"{at} is above {schema['maximum']}"] if value > schema.get("maximum", value) else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{at}.{name} is not known")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{at}[{i}]")]
    return errors


def check_calls(calls: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Add ``errors`` and ``uses`` (ids of other calls) to calls, and make their arguments canonical."""
    schema = calls.withColumns({"errors": F.array(F.lit("")), "uses": F.array(F.lit(""))}).schema

    def check(name: str | None, arguments: str | None) -> tuple[str | None, list[str], list[str]]:
        try:
            value = json.loads(arguments or "")
        except ValueError:
            return arguments, ["$ is not JSON"], []
        errors = schema_errors(value, tools[name]) if name in tools else ["the tool is not known"]
        return canonical(value), errors, sorted(set(references(value)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [check(n, a) for n, a in zip(batch["name"].to_pylist(), batch["arguments"].to_pylist())]
            written, errors, uses = zip(*rows) if rows else ((), (), ())
            texts = pa.list_(pa.string())
            new = {"arguments": pa.array(written, pa.string()), "errors": pa.array(errors, texts), "uses": pa.array(uses, texts)}
            yield pa.record_batch({f.name: new[f.name] if f.name in new else batch[f.name] for f in schema})

    return calls.mapInArrow(run, schema)


def call_steps(calls: DataFrame, run_dir: str) -> DataFrame:
    """(conv_id, call_id, step): step 0 uses no other call, and each call comes right after the last one it uses.

    Calls that wait for one another in a circle, or for such calls, get no step. References to calls
    that do not exist hold nothing up. In each round, calls whose uses all have steps get theirs, and a
    reference to a call that waits for one other call moves on to that one. So a chain of calls takes
    rounds in proportion to the logarithm of its length; only calls that wait for several others at
    once, one behind the other, take a round each.
    """
    key = ["conv_id", "call_id"]
    ids = calls.select(*key).distinct()
    links = (calls.select(*key, F.explode("uses").alias("used")).distinct()
             .join(ids.withColumnRenamed("call_id", "used"), ["conv_id", "used"])
             .select(*key, "used", F.lit(1).cast("long").alias("gap"), F.lit(None).cast("long").alias("reached")))
    links = write_table(links, f"{run_dir}/links")
    steps = [write_table(ids.join(links, key, "left_anti").withColumn("step", F.lit(0).cast("long")), f"{run_dir}/step-0")]
    while steps[-1].limit(1).count():
        number = len(steps)
        done = steps[-1].withColumnRenamed("call_id", "used")
        links = links.join(done, ["conv_id", "used"], "left").select(
            *key, "used", "gap", F.coalesce("reached", F.col("step") + F.col("gap")).alias("reached"))
        links = write_table(links, f"{run_dir}/links-{number}")
        waits = write_table(links.groupBy(*key).agg(
            F.count("*").alias("uses"), F.count("reached").alias("known"), F.max("reached").alias("step"),
            F.max("used").alias("next"), F.max("gap").alias("next_gap")), f"{run_dir}/waits-{number}")
        steps.append(waits.where("uses = known").select(*key, "step"))
        single = waits.where("uses = 1 and known = 0").select("conv_id", F.col("call_id").alias("used"), "next", "next_gap")
        # Gaps double without end in circles only, so the bound never meets a real one.
        gap = F.least(F.col("gap") + F.coalesce("next_gap", F.lit(0)), F.lit(1 << 60))
        links = (links.join(waits.where("uses > known").select(*key), key, "left_semi").join(single, ["conv_id", "used"], "left")
                 .select(*key, F.when(F.col("reached").isNull(), F.coalesce("next", "used")).otherwise(F.col("used")).alias("used"),
                         F.when(F.col("reached").isNull(), gap).otherwise(F.col("gap")).alias("gap"), "reached")
                 .groupBy(*key, "used").agg(F.max("gap").alias("gap"), F.max("reached").alias("reached")))
    merged = steps[0]
    for step in steps[1:]:
        merged = merged.union(step)
    return merged


def link_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict], run_dir: str) -> DataFrame:
    """One row per call with its result, and one per result without a call.

    ``calls`` has conv_id, call_id, turn, name and arguments (JSON); ``results`` has conv_id,
    call_id, turn and content. Rows without a conv_id or call_id are kept but linked with nothing, since
    nothing can name them. When an identifier repeats in a conversation, its first call takes its first result, and so on.

    Columns: conv_id, call_id, ``step`` (see ``call_steps``), ``call_turn``, ``result_turn``,
    ``status`` (linked, no_result or no_call), ``errors`` of the arguments, and ``line``, the call and
    result as canonical JSON. Sorting by conv_id, step, call_turn and call_id gives a valid order.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    keys = ["conv_id", "call_id"]

    def numbered(df: DataFrame, name: str) -> DataFrame:
        placed = sorted_places(df.where(named), [F.col(c) for c in (*keys, "turn")], f"{run_dir}/{name}")
        return running_total(placed, "nth", keys).drop("__place")

    calls, results = calls.select(*keys, "turn", "name", "arguments"), results.select(*keys, "turn", "content")
    checked = numbered(check_calls(calls.where(named), tools), "calls")
    answers = numbered(results, "results").withColumnRenamed("turn", "result_turn")
    # Nameless calls may use others, so they take part in the ordering under names that no call can use.
    nameless = with_place(check_calls(calls.where(~named), tools), f"{run_dir}/nameless").withColumn(
        "node", F.concat(F.lit(f"{uuid.uuid4().hex}-"), PLACE)).drop(PLACE)
    checked = checked.withColumn("node", F.col("call_id").cast("string"))
    nodes = checked.unionByName(nameless, allowMissingColumns=True).select("conv_id", F.col("node").alias("call_id"), "uses")
    steps = call_steps(nodes, run_dir).withColumnRenamed("call_id", "node")
    linked = (checked.withColumnRenamed("turn", "call_turn").join(answers, [*keys, "nth"], "full")
              .withColumn("node", F.coalesce("node", F.col("call_id").cast("string")))
              .unionByName(nameless.withColumnRenamed("turn", "call_turn"), allowMissingColumns=True)
              .join(steps.where("conv_id is not null"), ["conv_id", "node"], "left")
              .withColumn("step", F.when(F.col("conv_id").isNull(), 0).otherwise(F.col("step")))
              .unionByName(results.where(~named).withColumnRenamed("turn", "result_turn"), allowMissingColumns=True))
    status = (F.when(F.col("errors").isNull(), "no_call").when(F.col("result_turn").isNull() & F.col("content").isNull(), "no_result")
              .otherwise("linked"))
    rows = linked.select(*keys, "step", "call_turn", "result_turn", status.alias("status"), "errors", "name", "arguments", "content")
    schema = rows.drop("name", "arguments", "content").withColumn("line", F.lit("")).schema

    def line(row: dict) -> str:
        broken = row["errors"] is not None and "$ is not JSON" in row["errors"]
        arguments = row["arguments"] if broken or row["arguments"] is None else json.loads(row["arguments"])
        return canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array(map(line, batch.select(["call_id", "name", "arguments", "errors", "content"]).to_pylist()), pa.string())
            yield pa.record_batch({f.name: lines if f.name == "line" else batch[f.name] for f in schema})

    return rows.mapInArrow(write, schema)
