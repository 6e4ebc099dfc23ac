"""Validate events against schema V1, as raw JSON or as typed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from json import dumps

from pyspark.sql import DataFrame

from kerbline.functions import json_values as json
from kerbline.functions.expressions import (
    any_of,
    derive_columns,
    derive_without_pushdown,
    first_match,
    literal,
    is_in,
    record,
)
from kerbline.functions.numbers import outside
from kerbline.functions.wheels import WHEELS
from kerbline.schema.events import EVENT_SCHEMA, JSON_NAMES, get_raw_field
from kerbline.schema.v1 import FIELDS, Field


def _json_text_if_starts_with(*first_chars: str) -> Callable[[str], str]:
    return (
        lambda value: f"if({is_in(f'left(to_json({value}), 1)', first_chars)}, to_json({value}), NULL)"
    )


# JSON value parsers by field type. Each yields null on a type mismatch. Strings keep their JSON quotes.
_READERS = {
    "string": _json_text_if_starts_with('"'),
    "list": _json_text_if_starts_with("["),
    "boolean": _json_text_if_starts_with("t", "f"),
    "number": json.as_number,
    "integer": json.as_number,
    "wheels": json.as_numbers,
}


def with_schema_errors(parsed_events: DataFrame) -> DataFrame:
    """Add an `errors` array with one (field_path, rule) per schema violation. A null document gets one error at root."""
    parsed_columns = {
        _parsed_column_name(field.path): _parse_field_expr(field) for field in FIELDS
    }
    paths, rules = zip(
        *((field.path, rule) for field in FIELDS for rule in _field_rules(field)),
        strict=True,
    )
    rule_results = derive_columns(
        parsed_events, parsed_columns, {"_rules": f"array({', '.join(rules)})"}
    )

    field_errors = f"zip_with({literal(paths)}, _rules, (field_path, rule) -> {_error_struct('field_path', 'rule')})"
    error_arrays = [f"if(array_max(_rules) IS NULL, array(), {field_errors})"]
    error_arrays += [
        _element_errors(field) for field in FIELDS if field.kind == "wheels"
    ]
    combined_errors = (
        f"filter(concat({', '.join(error_arrays)}), error -> error.rule IS NOT NULL)"
    )
    errors = f"if(document IS NULL, array({_error_struct(literal('root'), literal('type'))}), {combined_errors})"
    return derive_without_pushdown(rule_results, "errors", errors).drop(
        *parsed_columns, "_rules"
    )


def _parsed_column_name(path: str) -> str:
    return "_" + path.replace(".", "_")


def _parse_field_expr(field: Field) -> str:
    if field.kind == "object":
        return f"if(nested.{field.path} IS NULL, NULL, true)"
    return _READERS[field.kind](get_raw_field(field.path))


def _error_struct(field_path: str, rule: str) -> str:
    return record({"field_path": field_path, "rule": rule})


def _range_rules(field: Field, value: str) -> dict[str, str]:
    limits = {"minimum": ("<", field.low), "maximum": (">", field.high)}
    return {
        rule: f"{value} {operator} {literal(bound)}"
        for rule, (operator, bound) in limits.items()
        if bound is not None
    }


def _field_rules(field: Field) -> Iterator[str]:
    """Yield expressions that evaluate to a violated rule's name or null. Mutually exclusive rules share an expression."""
    column = _parsed_column_name(field.path)
    has_wrong_type = f"{column} IS NULL AND {get_raw_field(field.path)} IS NOT NULL"
    rules = {"type": has_wrong_type}
    if field.required:
        rules["required"] = (
            f"{column} IS NULL AND {_parsed_column_name(field.parent) if field.parent else 'true'}"
        )
    if field.non_empty:
        rules["min_length"] = f"{column} = {literal(dumps(''))}"
    if field.kind == "wheels":
        rules["length"] = f"array_size({column}) != {len(WHEELS)}"
    else:
        rules |= _range_rules(field, column)
    yield first_match(rules)
    if field.kind == "integer":
        yield first_match({"type": f"{column} % 1 != 0"})
    if field.choices:
        yield first_match(
            {
                "enum": f"{has_wrong_type} OR NOT {is_in(column, map(dumps, field.choices))}"
            }
        )


def _element_errors(field: Field) -> str:
    rule = first_match({"type": "element IS NULL", **_range_rules(field, "element")})
    field_path = f"concat({literal(field.path)}, '.', place)"
    return f"coalesce(transform({_parsed_column_name(field.path)}, (element, place) -> {_error_struct(field_path, rule)}), array())"


def typed_schema_violation_expr() -> str:
    """Build a predicate that is true when a typed event violates schema V1.

    Only V1 fields present in `EVENT_SCHEMA` are checked. Null is treated as absent, and NaN passes.
    """
    columns_by_json_name = {
        json_name: column_name for column_name, json_name in JSON_NAMES.items()
    }
    conditions = []
    for field in FIELDS:
        column = columns_by_json_name.get(field.path, field.path)
        if column.rpartition(".")[2] in (
            EVENT_SCHEMA[field.parent] if field.parent else EVENT_SCHEMA
        ):
            conditions.extend(_typed_violation_conditions(field, column))
    return f"({any_of(conditions)} IS TRUE)"


def _typed_violation_conditions(field: Field, column: str) -> Iterator[str]:
    if field.required:
        yield f"{column} IS NULL"
    if field.non_empty:
        yield f"{column} = ''"
    if field.choices:
        yield f"NOT {is_in(column, field.choices)}"
    if field.kind in ("number", "integer"):
        yield outside(column, field.low, field.high)
    if field.kind == "wheels":
        yield f"array_size({column}) != {len(WHEELS)}"
        yield f"exists({column}, element -> element IS NULL OR {outside('element', field.low, field.high)})"
