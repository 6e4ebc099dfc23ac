-- The projected laps under the names of live telemetry.
-- uses: plan_lap_projection
SELECT plan_id, race_id, race_lap, printf('STINT_%02d', stint_number) AS stint_id, stint_number,
       compound AS tire_compound,
       row_number() OVER (PARTITION BY plan_id, stint_number ORDER BY race_lap)::INT AS tire_age_laps,
       pit_stop_count, vehicle_status, avg_tire_wear_pct, fuel_remaining_kg
FROM plan_lap_projection JOIN race_plans USING (plan_id)
