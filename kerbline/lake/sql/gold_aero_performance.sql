-- Downforce, drag and efficiency per lap.
-- uses: silver_events
SELECT session_id, car_id, lap_number, avg(speed_kmh) AS average_speed, avg(downforce) AS average_downforce,
       avg(drag_coefficient) AS drag_coefficient, avg(aero_efficiency) AS aero_efficiency, avg(wind_speed) AS wind_speed
FROM silver_events
GROUP BY ALL
