-- Every lap of every ranked run.
-- uses: run_ranking, checked_runs, checked_records, checked_stints
SELECT race_id, plan_rank, race_lap, plan_id, stint_number, compound, race_lap - start_lap + 1 AS tire_age_laps,
       fuel AS fuel_remaining_kg, starting_fuel - fuel AS fuel_consumed_kg,
       wear[1] AS tire_wear_fl, wear[2] AS tire_wear_fr, wear[3] AS tire_wear_rl, wear[4] AS tire_wear_rr,
       list_avg(wear) AS avg_tire_wear, lap_sec AS lap_time_sec, pit_sec AS pit_loss_sec,
       sum(lap_sec + pit_sec) OVER (PARTITION BY plan_id ORDER BY race_lap) AS cum_time_sec
FROM run_ranking JOIN checked_runs USING (plan_id, race_id) JOIN checked_records USING (plan_id)
JOIN checked_stints USING (plan_id)
WHERE race_lap BETWEEN start_lap AND end_lap
