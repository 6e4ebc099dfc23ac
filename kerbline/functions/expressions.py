"""Helpers for SQL literals, rule tables and derived columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Render a Python string, number, sequence or mapping as a SQL literal. Floats are rendered as doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, Mapping):
        return f"map({', '.join(f'{literal(key)}, {literal(item)}' for key, item in value.items())})"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def is_in(value: str, choices: Iterable[object]) -> str:
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def first_match(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the label of the first rule whose condition is true. A null condition does not match."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def all_matches(rules: Mapping[str, str]) -> str:
    """Return an array of the labels of all rules whose condition is true, in rule order."""
    labels = ", ".join(
        f"if({condition}, {literal(label)}, NULL)" for label, condition in rules.items()
    )
    return f"array_compact(array({labels}))"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def aliased_columns(columns: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for `select` or `agg` from a mapping of names to expressions."""
    return [F.expr(f"{expression} AS `{name}`") for name, expression in columns.items()]


def derive_columns(df: DataFrame, *projections: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Each projection can reference columns from earlier projections."""
    for projection in projections:
        df = df.withColumns(
            {name: F.expr(expression) for name, expression in projection.items()}
        )
    return df


def with_defaults(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Fill in defaults for columns that are missing, or null because some of the table's files lack them."""
    exprs = {name: name if name in df.columns else "NULL" for name in defaults}
    return derive_columns(
        df,
        {
            name: f"coalesce({exprs[name]}, {literal(value)})"
            for name, value in defaults.items()
        },
    )


def derive_without_pushdown(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter through a projection by inlining the projected expression at every reference
    in the filter. It does not push filters through a generator, so this uses a single-row explode.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS `{name}`")
