-- The duration of every lap.
-- uses: silver_events
SELECT session_id, car_id, lap_number, printf('%s_%s_L%02d', session_id, car_id, lap_number) AS lap_id,
       first(driver_id ORDER BY event_ts, event_id) AS driver_id,
       min(event_ts) AS lap_start_ts, max(event_ts) AS lap_end_ts,
       coalesce(nullif((epoch_us(lap_end_ts) - epoch_us(lap_start_ts)) / 1e6, 0), count(*)) AS lap_time_sec
FROM silver_events
GROUP BY session_id, car_id, lap_number
