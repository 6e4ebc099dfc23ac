-- The totals of the projected laps.
-- uses: plan_lap_projection, tidy_plans
SELECT plan_id, race_id, sum(lap_time_sec + pit_loss_sec) AS total_race_time_sec,
       arg_max(fuel_remaining_kg, race_lap) AS final_fuel_kg, starting_fuel - final_fuel_kg AS fuel_consumed_kg,
       arg_max(avg_tire_wear_pct, race_lap) AS avg_final_tire_wear_pct,
       max(greatest(tire_wear_fl, tire_wear_fr, tire_wear_rl, tire_wear_rr)) AS peak_wheel_wear,
       min(race_lap) FILTER (fuel_remaining_kg < 0 OR avg_tire_wear_pct > max_tire_wear) AS first_infeasible_lap,
       first_infeasible_lap IS NULL AS is_feasible
FROM plan_lap_projection JOIN tidy_plans USING (plan_id)
GROUP BY plan_id, race_id, starting_fuel
