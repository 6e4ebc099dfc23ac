-- The lap table of all three feeds.
-- uses: enriched_events
SELECT feed, session_id, car_id, lap_number,
       1000 * count(*) AS lap_time_ms,
       avg(speed_kmh) AS average_speed,
       max(speed_kmh) AS max_speed,
       avg(g_force) AS average_g_force,
       avg(tire_temp_avg) AS tire_temp_avg,
       avg(tire_wear_avg) AS tire_wear_avg,
       greatest(0, first(fuel_level ORDER BY event_ts, event_id) - last(fuel_level ORDER BY event_ts, event_id))
           AS fuel_consumed,
       count(*) FILTER (anomaly_flag) AS anomaly_count
FROM enriched_events
GROUP BY ALL
