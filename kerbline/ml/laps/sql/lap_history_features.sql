-- The times of the laps before every lap.
-- uses: lap_time_targets
SELECT session_id, car_id, lap_number,
       coalesce(lag(lap_time_sec) OVER car, lap_time_sec) AS previous_lap_time_sec,
       coalesce(avg(lap_time_sec) OVER recent, lap_time_sec) AS rolling_lap_time_mean,
       coalesce(stddev_samp(lap_time_sec) OVER recent, 0) AS rolling_lap_time_std,
       coalesce(sum(lap_time_sec) OVER (car ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS elapsed_session_time_sec
FROM lap_time_targets
WINDOW car AS (PARTITION BY session_id, car_id ORDER BY lap_number),
       recent AS (car ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
