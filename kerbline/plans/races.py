"""Race configuration validation and the tire compounds allowed in each weather mode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from kerbline.functions.expressions import derive_columns, first_match, literal, is_in
from kerbline.functions.numbers import is_finite

DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")
COMPOUNDS = DRY_COMPOUNDS + WET_COMPOUNDS
WEATHER_COMPOUNDS = {"DRY": DRY_COMPOUNDS, "WET": WET_COMPOUNDS, "MIXED": COMPOUNDS}

# Conditions that make a race unusable, keyed by setting. They are checked in order and the first match is reported.
INVALID_SETTING_CONDITIONS = {
    "race_id": "race_id = ''",
    "total_laps": "total_laps < 1",
    "starting_fuel": f"starting_fuel <= 0 OR NOT {is_finite('starting_fuel')}",
    "pit_stop_loss_sec": f"pit_stop_loss_sec <= 0 OR NOT {is_finite('pit_stop_loss_sec')}",
    "max_tire_wear": "max_tire_wear <= 0 OR max_tire_wear > 100",
    "min_stint_laps": "min_stint_laps < 1 OR min_stint_laps > total_laps",
    "max_stops": "max_stops < 0",
    "pit_step_laps": "pit_step_laps < 1",
    "weather_mode": f"NOT {is_in('weather_mode', WEATHER_COMPOUNDS)}",
}


@dataclass(frozen=True)
class TireRules:
    """Per-weather overrides of the allowed compounds, and whether a dry plan with a pit stop needs two compounds."""

    compounds: Mapping[str, Sequence[str]] = field(default_factory=dict)
    two_dry_compounds: bool = True

    def __post_init__(self) -> None:
        for weather, compounds in self.compounds.items():
            if weather not in WEATHER_COMPOUNDS or not 0 < len(compounds) == len(
                set(compounds) & set(COMPOUNDS)
            ):
                raise ValueError(
                    f"{weather}={','.join(compounds)} is not a known weather with different known compounds"
                )


def check_races(configs_df: DataFrame, rules: TireRules = TireRules()) -> DataFrame:
    """Add `reason`, `usable`, `allowed_compounds` and `changes_compound`, and uppercase `weather_mode`."""
    compounds_by_weather = literal({**WEATHER_COMPOUNDS, **rules.compounds})
    return derive_columns(
        configs_df,
        {"weather_mode": "upper(weather_mode)"},
        {"reason": first_match(INVALID_SETTING_CONDITIONS)},
        {
            "usable": "reason IS NULL",
            "allowed_compounds": f"if(reason IS NULL, {compounds_by_weather}[weather_mode], NULL)",
            "changes_compound": f"weather_mode = 'DRY' AND {rules.two_dry_compounds}",
        },
    )


def get_usable_races(
    configs_df: DataFrame, rules: TireRules = TireRules()
) -> DataFrame:
    return check_races(configs_df, rules).filter("usable").drop("usable", "reason")
