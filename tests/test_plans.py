import re
from functools import cache
from itertools import combinations, pairwise, product

import pytest

from kerbline.plans import export, queries
from kerbline.plans.races import get_usable_races
from kerbline.plans.saved import get_well_formed_plans
from tests.support.compare import collect_sorted_rows
from tests.support.samples import make_dataframe, plan, race

COMPOUND_FACTORS = {
    "SOFT": 1.4,
    "MEDIUM": 1.0,
    "HARD": 0.7,
    "INTERMEDIATE": 1.1,
    "WET": 1.2,
}
ALLOWED_COMPOUNDS = {
    "DRY": ["SOFT", "MEDIUM", "HARD"],
    "WET": ["INTERMEDIATE", "WET"],
    "MIXED": list(COMPOUND_FACTORS),
}


def make_races_df(spark, *rows):
    return get_usable_races(make_dataframe(spark, "race_configs", list(rows)))


@cache
def stint_wear(compound, laps):
    """Return the mean tire wear summed over a stint's laps, and the peak wear of any tire."""
    wear_by_lap = [
        [
            min(100, age * 0.8 * COMPOUND_FACTORS[compound] * wheel_factor)
            for wheel_factor in (1.05, 1.02, 0.98, 0.95)
        ]
        for age in range(1, laps + 1)
    ]
    return sum(map(sum, wear_by_lap)) / 4, max(wear_by_lap[-1])


def brute_force_plan_times(race_config, num_stops):
    """Return the race time of every feasible plan by enumerating all pit lap and compound combinations."""
    laps = race_config["total_laps"]
    fuel = race_config["starting_fuel"]
    plan_times = {}
    base_time = (
        sum(90 + 1.5 * (fuel - 2 * lap) / fuel for lap in range(1, laps + 1))
        + num_stops * race_config["pit_stop_loss_sec"]
    )
    for pit_laps in combinations(range(1, laps), num_stops):
        lap_ranges = list(pairwise([0, *pit_laps, laps]))
        if fuel < 2 * laps or any(
            end - start < race_config["min_stint_laps"] for start, end in lap_ranges
        ):
            continue
        for compounds in product(
            ALLOWED_COMPOUNDS[race_config["weather_mode"]], repeat=num_stops + 1
        ):
            stints = list(zip(compounds, lap_ranges, strict=True))
            wear_sums, wear_peaks = zip(
                *(
                    stint_wear(compound, end - start)
                    for compound, (start, end) in stints
                ),
                strict=True,
            )
            violates_dry_rule = (
                race_config["weather_mode"] == "DRY"
                and num_stops
                and len(set(compounds)) == 1
            )
            if (
                max(wear_peaks) <= race_config["max_tire_wear"]
                and not violates_dry_rule
            ):
                plan_times[
                    "|".join(
                        f"{compound}:{start + 1}-{end}"
                        for compound, (start, end) in stints
                    )
                ] = base_time + 0.02 * sum(wear_sums)
    return plan_times


def test_both_export_formats_round_trip_and_mismatches_are_detected(spark, tmp_path):
    saved_plans = [
        plan(1, ("soft", 1, 20), ("HARD", 21, 50), race_id="Ö"),
        plan(2, ("HARD", 1, 50), race_id="Ö") | {"pit_stops": None},
    ]
    saved_plans[0]["stints"][0]["ending_fuel"] = 0.1 + 0.2
    plans_df = get_well_formed_plans(
        make_dataframe(spark, "race_plans", saved_plans),
        make_races_df(spark, race("Ö")),
    )
    export.export_plans(plans_df, str(tmp_path))

    expected_df = export.plan_documents(plans_df)
    for load in (export.load_plan_table, export.load_plan_documents):
        assert collect_sorted_rows(
            load(spark, str(tmp_path)), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
    (tmp_path / "plan_documents" / "stray.json").write_text('{"plan_id": 3}\n')
    with pytest.raises(Exception, match="exports of plan 3 differ"):
        export.load_verified(spark, str(tmp_path)).collect()
