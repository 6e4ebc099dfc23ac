"""Helpers for per-wheel arrays: four readings ordered front left, front right, rear left, rear right."""

from __future__ import annotations

from kerbline.functions.expressions import literal
from kerbline.functions.numbers import mean_of

WHEELS = ("fl", "fr", "rl", "rr")


def per_wheel(prefix: str) -> list[str]:
    """Return the four per-wheel column names for a prefix."""
    return [f"{prefix}_{wheel}" for wheel in WHEELS]


def wheel_values(wheel_array: str, default: float | None = None) -> list[str]:
    """Extract the four readings from an array, filling missing ones with the default."""
    readings = [f"get({wheel_array}, {index})" for index in range(len(WHEELS))]
    return (
        readings
        if default is None
        else [f"coalesce({reading}, {literal(default)})" for reading in readings]
    )


def wheel_mean(wheel_array: str, default: float | None = None) -> str:
    return mean_of(wheel_values(wheel_array, default))


def violates_wheel_range(wheel_array: str, low: float, high: float) -> str:
    """Return true for a non-empty array unless it has exactly four numbers, all within the bounds.

    Nulls sort first and NaN compares greater than any number, so both fail the range check.
    """
    in_range = f"get(sort_array({wheel_array}), 0) >= {low} AND array_max({wheel_array}) <= {high}"
    return f"(array_size({wheel_array}) > 0 AND (array_size({wheel_array}) = {len(WHEELS)} AND {in_range}) IS NOT TRUE)"
