-- The 26 features of every Silver event, and its split.
-- uses: silver_build, temporal_split
SELECT silver_build.* EXCLUDE (arrival_seq), split,
       greatest(0, tire_wear_avg - lag(tire_wear_avg) OVER recent) AS tire_wear_rate,
       coalesce(downforce / nullif(speed_ms + 0.00001, 0), 0) AS downforce_per_speed,
       coalesce(torque / nullif(rpm + 1, 0), 0) AS torque_per_rpm,
       torque * rpm / 9548.8 AS estimated_power_kw,
       (epoch_us(event_ts) - min(epoch_us(event_ts)) OVER (PARTITION BY session_id)) / 1e6 AS elapsed_time_sec,
       avg(speed_kmh) OVER recent AS rolling_speed_mean_5,
       stddev_pop(speed_kmh) OVER recent AS rolling_speed_std_5,
       avg(tire_temp_avg) OVER recent AS rolling_tire_temp_5,
       avg(tire_wear_avg) OVER recent AS rolling_tire_wear_5
FROM silver_build JOIN temporal_split USING (event_id, event_ts)
WINDOW recent AS (PARTITION BY session_id ORDER BY event_ts, event_id ROWS 5 PRECEDING)
