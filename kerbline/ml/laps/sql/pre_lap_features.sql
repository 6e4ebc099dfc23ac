-- Every lap described by the lap before it, or by its own first event.
-- uses: silver_events
WITH shifted AS (
    SELECT * REPLACE (lap_number + 1 AS lap_number) FROM silver_events
), sources AS (
    FROM shifted SEMI JOIN silver_events USING (session_id, car_id, lap_number)
    UNION ALL
    FROM silver_events ANTI JOIN shifted USING (session_id, car_id, lap_number)
    QUALIFY row_number() OVER (PARTITION BY session_id, car_id, lap_number ORDER BY event_ts, event_id) = 1
)
SELECT session_id, car_id, lap_number,
       avg(speed_kmh) AS average_speed_before_lap,
       max(speed_kmh) AS max_speed_before_lap,
       avg(acceleration_estimate) AS average_acceleration_before_lap,
       avg(COLUMNS('^(g_force|downforce|drag_coefficient|wind_speed|aero_efficiency|rpm|torque)$'))
           AS "average_\1_before_lap",
       avg(COLUMNS('^(tire_temp_avg|tire_wear_avg|tire_stress_index)$')) AS "\1_before_lap",
       max(COLUMNS('^(tire_temp_max|tire_wear_max)$')) AS "\1_before_lap",
       0.1::DOUBLE AS tire_wear_rate_before_lap,
       600::DOUBLE AS estimated_power_kw_before_lap,
       last(fuel_remaining_pct ORDER BY event_ts, event_id) AS fuel_remaining_pct_before_lap
FROM sources
GROUP BY session_id, car_id, lap_number
