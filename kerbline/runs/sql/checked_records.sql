-- The lap records of the checked runs, each once, with 0 for missing readings.
-- uses: checked_runs
SELECT plan_id, record_no, race_lap, max_tire_wear, degradation, coalesce(fuel_remaining_kg, 0) AS fuel,
       [coalesce(x, 0) FOR x IN [tire_wear_fl, tire_wear_fr, tire_wear_rl, tire_wear_rr]] AS wear,
       coalesce(lap_time_sec, 0) AS lap_sec, coalesce(pit_loss_sec, 0) AS pit_sec,
       record_no = max(record_no) OVER (PARTITION BY plan_id) AS is_last
FROM (SELECT DISTINCT * FROM run_laps) JOIN checked_runs USING (plan_id)
