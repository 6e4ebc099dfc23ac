-- Fuel use per session and car.
-- uses: silver_events
SELECT session_id, car_id,
       first(fuel_level ORDER BY event_ts, event_id) AS starting_fuel,
       last(fuel_level ORDER BY event_ts, event_id) AS ending_fuel,
       greatest(0, starting_fuel - ending_fuel) AS fuel_consumed,
       fuel_consumed / count(DISTINCT lap_number) AS avg_consumption_per_lap
FROM silver_events
GROUP BY session_id, car_id
