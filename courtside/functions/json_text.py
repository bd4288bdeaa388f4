"""Strict JSON parsing and null-preserving serialization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Spark's parser allows 1,000 nesting levels, and ``parse_strict_json_object`` uses two of them.
MAX_DEPTH = 998


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once per row, however many times ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def to_compact_json(value: Column) -> Column:
    """Serialize to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def parse_strict_json_object(
    text: Column, fields_ddl: str, validator: Callable[[Column], Column] | None = None
) -> Column:
    """Parse exactly one JSON object into a struct with the schema ``fields_ddl``.

    Returns null for any other input, or if the struct fails ``validator``.

    ``from_json`` stops after the first value, so it silently accepts trailing content. To detect
    this, the text is parsed as the middle element of a three-element array, between two sentinels.
    The sentinels contain a hash of the text, so the input cannot forge them, and both appear at the
    expected positions only if there is exactly one value between them.
    """
    checksum = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_fence":"'), checksum, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"values ARRAY<STRUCT<{fields_ddl}, _fence STRING>>, corrupt STRING"

    def is_valid(parsed: Column) -> Column:
        first, payload, last = (F.get(parsed["values"], index) for index in range(3))
        is_well_formed = (
            parsed["corrupt"].isNull()
            & (F.size(parsed["values"]) == 3)
            & (first["_fence"] == checksum)
            & (last["_fence"] == first["_fence"])
        )
        return is_well_formed & validator(payload) if validator else is_well_formed

    valid_results = F.filter(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return F.get(F.get(valid_results, 0)["values"], 1)


def exceeds_max_depth(text: Column) -> Column:
    """Check whether ``text`` looks like a balanced JSON object nested deeper than ``MAX_DEPTH``."""
    brackets = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++', "")

    def build_state(depth: Column, max_depth: Column) -> Column:
        return F.struct(
            depth.alias("depth"), F.greatest(depth, max_depth).alias("deepest")
        )

    is_too_deep = F.aggregate(
        F.split(brackets, ""),
        build_state(F.lit(0), F.lit(0)),
        lambda acc, char: build_state(
            acc.depth + F.when(char.isin("[", "{"), 1).otherwise(-1), acc.deepest
        ),
        lambda acc: (acc.depth == 0) & (acc.deepest > MAX_DEPTH),
    )
    return text.rlike(r"\A\s*\{") & (F.length(text) > 2 * MAX_DEPTH) & is_too_deep
