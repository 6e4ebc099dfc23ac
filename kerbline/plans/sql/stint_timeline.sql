-- The stints of every well-formed plan with their stops.
-- uses: tidy_plans, saved_stints, saved_stops
SELECT plan_id, pos AS stint_position, 'Stint ' || stint_number || ': ' || compound AS stint_label, start_lap, end_lap,
       end_lap - start_lap + 1 AS stint_laps, starting_fuel - ending_fuel AS fuel_consumed,
       ending_tire_wear - starting_tire_wear AS wear_delta, wear_delta / stint_laps AS degradation_pct_per_lap,
       CASE WHEN wear_delta > 0 THEN greatest(0, floor((85 - ending_tire_wear) / degradation_pct_per_lap))::BIGINT END
           AS estimated_remaining_laps,
       pit_lap, duration_sec AS pit_duration_sec
FROM saved_stints
SEMI JOIN tidy_plans USING (plan_id)
LEFT JOIN (SELECT plan_id, stint_before AS stint_number, pit_lap, duration_sec FROM saved_stops
           QUALIFY place = max(place) OVER (PARTITION BY plan_id, stint_before)) USING (plan_id, stint_number)
