-- What incremental loads append to Silver, without the acceleration, which depends on where loads end.
-- uses: silver_events
SELECT event_id, arrival_seq, session_id, car_id, event_ts, speed_ms, tire_wear_avg, tire_stress_index,
       fuel_remaining_pct
FROM silver_events ANTI JOIN seen_events USING (event_id)
