-- Every lap of every valid saved plan.
-- uses: tidy_plans, plan_rule_check, saved_stints, tire_curves
WITH laps AS (
    SELECT plan_id, stint_number, compound, start_lap, tidy_plans.starting_fuel, stops,
           unnest(range(start_lap, end_lap + 1))::INT AS race_lap
    FROM tidy_plans JOIN plan_rule_check USING (plan_id) JOIN saved_stints USING (plan_id)
    WHERE valid
), stopped AS (
    SELECT *, race_lap - start_lap + 1 AS age, [p.duration_sec FOR p IN stops IF p.pit_lap = race_lap][-1] AS stop_sec
    FROM laps
)
SELECT plan_id, race_lap, stint_number, compound, if(stop_sec IS NULL, 'ON_TRACK', 'IN_PIT') AS vehicle_status,
       (count(stop_sec) OVER race)::INT AS pit_stop_count,
       wear[1] AS tire_wear_fl, wear[2] AS tire_wear_fr, wear[3] AS tire_wear_rl, wear[4] AS tire_wear_rr,
       mean_wear AS avg_tire_wear_pct, starting_fuel - 2 * race_lap AS fuel_remaining_kg,
       90 + 1.5 * fuel_remaining_kg / starting_fuel + 0.02 * mean_wear AS lap_time_sec,
       coalesce(stop_sec, 0) AS pit_loss_sec, sum(lap_time_sec + pit_loss_sec) OVER race AS race_time_sec
FROM stopped JOIN tire_curves USING (compound, age)
WINDOW race AS (PARTITION BY plan_id ORDER BY race_lap)
