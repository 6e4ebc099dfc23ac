-- Compound, temperature, wear and stress per lap.
-- uses: silver_events
SELECT session_id, car_id, lap_number,
       first(coalesce(tires.compound, 'SOFT') ORDER BY event_ts, event_id) AS compound,
       avg(tire_temp_avg) AS avg_tire_temp,
       max(tire_temp_max) AS max_tire_temp,
       greatest(0, last(tire_wear_avg ORDER BY event_ts, event_id) - first(tire_wear_avg ORDER BY event_ts, event_id))
           AS tire_wear_delta,
       avg(tire_stress_index) AS tire_stress
FROM silver_events
GROUP BY ALL
