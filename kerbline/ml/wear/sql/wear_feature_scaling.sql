-- The median, mean and scale of each wear feature in the train rows.
-- uses: silver_events, wear_horizon_pairs, wear_dataset_prepare
WITH train AS (
    SELECT COLUMNS('^(tire_wear|tire_temp|previous_wear_delta)_'), speed_kmh, speed_ms, acceleration_estimate, g_force,
           tire_stress_index, downforce, drag_coefficient, wind_speed, aero_efficiency, rpm, torque, fuel_remaining_pct,
           0.1::DOUBLE AS tire_wear_rate, 600::DOUBLE AS estimated_power_kw, 0::DOUBLE AS elapsed_time_sec
    FROM wear_dataset_prepare
    JOIN (SELECT event_id, COLUMNS('^tire_temp_') FROM wear_horizon_pairs) USING (event_id)
    JOIN (SELECT * EXCLUDE (tire_wear_avg, tire_wear_max, tire_temp_avg, tire_temp_max) FROM silver_events)
        USING (event_id)
    WHERE split = 'train'
)
SELECT feature, median(amount) AS train_median, avg(amount) AS train_mean,
       if(count(DISTINCT amount) > 1, stddev_pop(amount), 1) AS train_scale
FROM train UNPIVOT (amount FOR feature IN (COLUMNS(*)))
GROUP BY feature
