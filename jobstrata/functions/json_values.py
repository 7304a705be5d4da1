"""Strictly typed accessors for JSON stored as VARIANT.

Spark's built-in accessors coerce types, reading "true" as true and 12 as '12'. Feeds often send the
wrong type, so these accessors treat a type mismatch as a missing value instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstrata.functions.evaluation import evaluate_once

_END_SENTINEL = "end of json text"


def parse_json(text: Column | str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    `try_parse_json` ignores anything after the first value. Wrapping the text in a two-element
    array that ends with a sentinel detects trailing content without parsing twice.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap_value(pair: Column) -> Column:
        is_single_value = (
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        ) & variant_at_path(pair, "$[2]").isNull()
        return F.when(is_single_value, variant_at_path(pair, "$[0]"))

    return evaluate_once(wrapped, unwrap_value)


def variant_at_path(value: Column | str, path: str) -> Column:
    """Return the variant at a JSON path, or null if any path segment is missing or has the wrong type."""
    return F.try_variant_get(value, path, "variant")


def elements(value: Column | str, path: str = "$") -> Column:
    """Return the elements of the array at `path`, or null if it is not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def is_object(value: Column | str) -> Column:
    """Return whether the value is a JSON object; never null."""
    return F.try_variant_get(value, "$", "struct<unused: variant>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = F.expr(
        "map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"
    )
    return F.coalesce(
        F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 3)),
        F.lit("number"),
    )


def json_string(value: Column | str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _get_if_type(value, "STRING")


def json_integer(value: Column | str) -> Column:
    """Return the value if it is a JSON integer literal (5, but not 5.0), otherwise null."""
    return _get_if_type(value, "BIGINT")


def json_true(value: Column | str) -> Column:
    """Return whether the value is JSON true; never null."""
    return _get_if_type(value, "BOOLEAN").eqNullSafe(True)


def json_number(value: Column | str) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.when(json_type(value) == "number", F.try_variant_get(value, "$", "double"))


def json_id(value: Column | str) -> Column:
    """Return a string ID: a non-empty string unchanged, a number in plain notation (12.0 is '12'), otherwise null.

    Numbers of up to 38 digits are exact. Longer numbers and those in scientific notation are parsed as doubles,
    which keep 15 to 17 significant digits, so IDs that differ only beyond that precision collide.
    """
    sql_type = F.schema_of_variant(value)
    return F.when(
        sql_type == "DOUBLE",
        _format_plain_decimal(F.try_variant_get(value, "$", "double")),
    ).when(
        sql_type.rlike("^(STRING|BIGINT|DECIMAL)"),
        F.nullif(F.try_variant_get(value, "$", "string"), F.lit("")),
    )


def _format_plain_decimal(number: Column) -> Column:
    """Format a finite double without an exponent or trailing fractional zeros.

    The JVM prints only the digits that identify a double, then pads with zeros; 340 places cover the smallest double.
    """
    padded = F.format_string("%.340f", number + 0.0)
    return F.when(
        F.abs(number) < math.inf, F.regexp_replace(padded, r"\.0*+$|(?<=[1-9])0++$", "")
    )


def _get_if_type(value: Column | str, sql_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(value, "$", sql_type)
    )
