-- Speed, tires and rain per kind of session.
-- uses: raw_measures
SELECT session_type, count(DISTINCT arrival_seq) AS event_count,
       avg(amount) FILTER (measure = 'speed') AS mean_speed,
       max(amount) FILTER (measure = 'speed') AS max_speed,
       avg(amount) FILTER (measure = 'tire_temp_fl') AS mean_tire_temp,
       max(amount) FILTER (measure = 'tire_wear_fl') AS max_tire_wear,
       avg(amount) FILTER (measure = 'rain_intensity') AS mean_rain
FROM raw_measures
WHERE session_type IS NOT NULL
GROUP BY session_type
