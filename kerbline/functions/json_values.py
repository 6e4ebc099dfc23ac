"""Strictly typed accessors for JSON stored as VARIANT.

Spark's built-in casts are lenient: they coerce "12" and true to numbers. These accessors return null unless
the value has the requested JSON type, as required for validation and typed ingestion.
"""

from __future__ import annotations

from collections.abc import Iterable


def _parse_strict(text: str, data_type: str, sentinel_expr: str) -> str:
    """Parse a string as the given type, returning null unless it contains exactly one JSON value.

    Spark ignores trailing content after the first value. To detect it, the string is wrapped in an array that
    ends with a sentinel holding the string's hash. The sentinel must parse as the second and last element.
    """
    wrapped = f"""concat('[', {text}, ',{{"seal":', xxhash64({text}), '}}]')"""
    is_single_value = f"array_size(pair) = 2 AND {sentinel_expr} = xxhash64({text})"
    parsed = f"try_cast(try_parse_json({wrapped}) AS array<{data_type}>)"
    return (
        f"transform(array({parsed}), pair -> if({is_single_value}, pair[0], NULL))[0]"
    )


def _null_unless_object(text: str, parsed: str) -> str:
    return rf"if({text} RLIKE r'^\s*\{{', {parsed}, NULL)"


def parse_json(text: str) -> str:
    """Parse a string as VARIANT, returning null unless it contains exactly one JSON value."""
    return _parse_strict(
        text, "variant", "try_variant_get(get(pair, 1), '$.seal', 'bigint')"
    )


def parse_json_object(text: str) -> str:
    return _null_unless_object(text, parse_json(text))


def fields_struct_type(field_names: Iterable[str]) -> str:
    """Build a struct type to cast an object to. The cast reads it once, which is much faster than per-field lookups."""
    return f"struct<{', '.join(f'`{name}`: variant' for name in field_names)}>"


def parse_json_fields(text: str, field_names: Iterable[str]) -> str:
    """Parse the named fields, returning null unless the string is exactly one JSON object. Missing fields are null."""
    sentinel_expr = "try_cast(to_json(get(pair, 1).seal) AS bigint)"
    return _null_unless_object(
        text,
        _parse_strict(text, fields_struct_type([*field_names, "seal"]), sentinel_expr),
    )


def get_json_field(value: str, path: str) -> str:
    """Extract the field at a dotted path. A missing field is SQL null; a JSON null is not."""
    return f"try_variant_get({value}, '$.{path}')"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS struct<any_member: variant>) IS NOT NULL)"


def as_array(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def as_string(value: str) -> str:
    """Extract a JSON string. Casting through binary rejects every other JSON type."""
    return f"string(try_cast({value} AS binary))"


def as_text(value: str) -> str:
    """Return a JSON string as is, and serialize any other non-null value to JSON."""
    return f"try_cast({value} AS string)"


def as_number(value: str) -> str:
    """Extract a JSON number. No other type serializes to numeric text; numbers too large to serialize are infinite."""
    overflow_fallback = (
        f"if(schema_of_variant({value}) = 'DOUBLE', try_cast({value} AS double), NULL)"
    )
    return f"coalesce(try_cast(to_json({value}) AS double), {overflow_fallback})"


def as_integer(value: str) -> str:
    """Extract a JSON number that has no fractional part and fits in an int."""
    number = f"try_cast(to_json({value}) AS double)"
    return f"if({number} % 1 = 0, try_cast({number} AS int), NULL)"


def as_boolean(value: str) -> str:
    return f"CASE to_json({value}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_numbers(value: str) -> str:
    """Extract a JSON array of numbers, replacing non-numeric elements with null."""
    return f"transform({as_array(value)}, element -> {as_number('element')})"
