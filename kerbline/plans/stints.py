"""SQL expression builders for a plan's stints array."""

from __future__ import annotations


def sort_stints(stints: str) -> str:
    """Build an expression that sorts stints by `stint_number`, preserving array order for ties."""
    indexed_stints = f"transform({stints}, (stint, place) -> struct(stint.stint_number AS number, place, stint))"
    return f"sort_array({indexed_stints}).stint"


def canonical_key(stints: str) -> str:
    """Build the strategy key expression from sorted stints, e.g. SOFT:1-20|HARD:21-50."""
    stint_key_expr = "concat(stint.compound, ':', stint.start_lap, '-', stint.end_lap)"
    return f"array_join(transform({stints}, stint -> {stint_key_expr}), '|')"


def scenario_id(race_id: str, strategy_key: str) -> str:
    """Build an expression that hashes the race ID and strategy key into a short, deterministic ID."""
    return (
        f"concat('SCN_', left(sha2(concat({race_id}, '::', {strategy_key}), 256), 12))"
    )


def stint_laps(stint: str) -> str:
    """Build an expression for a stint's lap count, including both the start and end laps."""
    return f"(bigint({stint}.end_lap) - {stint}.start_lap + 1)"


def stint_id(stint_number: str) -> str:
    return f"concat(if({stint_number} < 10, 'STINT_0', 'STINT_'), {stint_number})"
