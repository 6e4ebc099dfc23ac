-- How the laps of each car on each compound compare with that compound's best temperature.
-- uses: gold_tire_performance, compound_properties
SELECT session_id, car_id, upper(laps.compound) AS compound, optimum_temp, count(*) AS laps,
       avg(avg_tire_temp - optimum_temp) AS mean_temp_offset,
       count(*) FILTER (round(avg_tire_temp - optimum_temp, 6) < -10) AS cold_laps,
       count(*) FILTER (round(avg_tire_temp - optimum_temp, 6) BETWEEN -10 AND 10) AS laps_in_window,
       count(*) FILTER (round(avg_tire_temp - optimum_temp, 6) > 10) AS hot_laps
FROM gold_tire_performance AS laps
LEFT JOIN compound_properties ON upper(laps.compound) = compound_properties.compound
GROUP BY ALL
