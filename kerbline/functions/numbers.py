"""Arithmetic helpers that handle null, NaN, infinity and division by zero.

These helpers rely on Spark ordering NaN above every number, including infinity.
"""

from __future__ import annotations

from collections.abc import Sequence

from kerbline.functions.expressions import literal

DECIMAL_NUMBER = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def is_finite(value: str) -> str:
    return f"(abs({value}) < double('inf'))"


def finite_or(value: str, default: float | None) -> str:
    """Replace null, NaN and infinite values with the default."""
    return f"if({is_finite(value)}, {value}, {literal(default)})"


def outside(value: str, low: float | None, high: float | None) -> str:
    """Check whether a number is outside the inclusive bounds. Returns false for NaN and null for null."""
    checks = [
        f"{value} {op} {literal(bound)}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return f"(({' OR '.join(checks) or 'false'}) AND NOT isnan({value}))"


def differs(left: str, right: str, tolerance: float) -> str:
    """Check whether two numbers differ by more than the tolerance, or either is not finite."""
    return f"(abs({left} - {right}) > {literal(tolerance)})"


def clamp(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {literal(float(low))}), {literal(float(high))})"


def safe_divide(dividend: str, divisor: str, default: float = 0.0) -> str:
    """Return the quotient, or `default` if the divisor is zero or either operand is null."""
    return f"coalesce(try_divide({dividend}, {divisor}), {literal(default)})"


def percent(part: str, total: str, default: float = 0.0) -> str:
    return safe_divide(f"100D * ({part})", total, default)


def mean_of(values: Sequence[str]) -> str:
    return f"(({' + '.join(values)}) / {len(values)})"


def max_of(values: Sequence[str]) -> str:
    return f"greatest({', '.join(values)})" if len(values) > 1 else values[0]


def parse_number(text: str) -> str:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Returns 0 for any other input."""
    return finite_or(
        f"if({text} RLIKE {literal(DECIMAL_NUMBER)}, try_cast({text} AS double), NULL)",
        0.0,
    )
