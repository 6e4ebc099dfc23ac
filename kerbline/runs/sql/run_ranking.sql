-- The ten best valid runs of each race.
-- uses: checked_runs, checked_stints, run_verdicts
SELECT race_id, plan_id, canonical_key, total_race_time_sec, pit_stop_count, final_fuel_kg, warning_count,
       total_race_time_sec - min(total_race_time_sec) OVER (PARTITION BY race_id) AS delta_to_leader_sec,
       (final_wear_fl + final_wear_fr + final_wear_rl + final_wear_rr) / 4 AS avg_final_tire_wear_pct,
       row_number() OVER (PARTITION BY race_id ORDER BY total_race_time_sec, pit_stop_count, final_fuel_kg DESC,
                          round(avg_final_tire_wear_pct, 6), canonical_key, plan_id)::INT AS plan_rank
FROM checked_runs
JOIN run_verdicts USING (plan_id, race_id)
JOIN (SELECT plan_id, string_agg(compound || ':' || start_lap || '-' || end_lap, '|' ORDER BY pos) AS canonical_key
      FROM checked_stints GROUP BY plan_id) USING (plan_id)
WHERE valid
QUALIFY plan_rank <= 10
