-- The projected totals of every legal plan.
-- uses: enumerated_stints, tire_curves, usable_races
WITH races AS (
    SELECT *, list_sum([90 + 1.5 * (starting_fuel - 2 * lap) / starting_fuel FOR lap IN generate_series(1, total_laps)])
        AS unworn_sec
    FROM usable_races
)
SELECT race_id, canonical_key, stops AS pit_stop_count,
       any_value(unworn_sec + stops * pit_stop_loss_sec) + 0.02 * sum(summed_wear) AS total_race_time_sec,
       any_value(starting_fuel - 2 * total_laps) AS final_fuel_kg,
       arg_max(mean_wear, stint_number) AS avg_final_tire_wear_pct,
       final_fuel_kg >= 0 AND bool_and(list_max(wear) <= max_tire_wear) AS finishes
FROM (SELECT *, end_lap - start_lap + 1 AS age FROM enumerated_stints)
JOIN tire_curves USING (compound, age)
JOIN races USING (race_id)
GROUP BY race_id, canonical_key, stops
