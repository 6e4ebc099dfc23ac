-- Reported totals that break limits or disagree with the records.
-- uses: checked_runs, checked_records
WITH runs AS (
    FROM checked_runs
    LEFT JOIN (SELECT plan_id, count(*) AS records, sum(lap_sec + pit_sec) AS seconds FROM checked_records GROUP BY ALL)
        USING (plan_id)
    LEFT JOIN (SELECT plan_id, race_lap, fuel, wear FROM checked_records WHERE is_last) USING (plan_id)
), wheels AS (
    SELECT *, unnest(['FL', 'FR', 'RL', 'RR']) AS wheel, unnest(wear) AS recorded,
           unnest([final_wear_fl, final_wear_fr, final_wear_rl, final_wear_rr]) AS reported
    FROM runs
), found(plan_id, category, constraint_id, lap_number, wheel) AS (
    SELECT plan_id, 'FUEL', 'FUEL_DEPLETED', NULL, NULL FROM runs WHERE final_fuel_kg < 0
    UNION ALL SELECT plan_id, 'TIRE', 'NUMERICAL_ANOMALY_NAN', NULL, wheel FROM wheels WHERE NOT isfinite(reported)
    UNION ALL SELECT plan_id, 'TIRE', 'TIRE_WEAR_EXCEEDED', NULL, wheel FROM wheels
              WHERE isfinite(reported) AND reported > max_tire_wear
    UNION ALL SELECT plan_id, 'DISTANCE', 'RACE_DISTANCE_MISMATCH', NULL, NULL FROM runs
           WHERE reported_laps != total_laps
    UNION ALL SELECT plan_id, 'DISTANCE', 'LAP_RECORDS_COUNT_MISMATCH', NULL, NULL FROM runs
              WHERE records IS DISTINCT FROM total_laps
    UNION ALL SELECT plan_id, 'CONSISTENCY', 'RACE_TIME_MISMATCH', NULL, NULL FROM runs
              WHERE NOT isfinite(seconds - total_race_time_sec) OR abs(seconds - total_race_time_sec) > 0.05
    UNION ALL SELECT plan_id, 'CONSISTENCY', 'FINAL_FUEL_MISMATCH', race_lap, NULL FROM runs
              WHERE NOT isfinite(fuel - final_fuel_kg) OR abs(fuel - final_fuel_kg) > 0.001
    UNION ALL SELECT plan_id, 'CONSISTENCY', 'FINAL_TIRE_WEAR_MISMATCH', race_lap, wheel FROM wheels
              WHERE NOT isfinite(recorded - reported) OR abs(recorded - reported) > 0.01
)
SELECT *, if(category = 'CONSISTENCY', 'HIGH', 'CRITICAL') AS severity FROM found
