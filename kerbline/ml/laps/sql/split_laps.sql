-- The features, target and split of every lap.
-- uses: lap_time_targets, pre_lap_features, lap_history_features
WITH sized AS (
    SELECT session_id, car_id, lap_number, lap_time_sec,
           row_number() OVER (ORDER BY session_id, car_id, lap_number) AS row_no, count(*) OVER () AS n,
           round_even(n * 70 / 100, 0) AS a, a + round_even(n * 15 / 100, 0) AS b, b >= n AND n > 2 AS tight
    FROM lap_time_targets
)
SELECT * EXCLUDE (row_no, n, a, b, tight),
       CASE WHEN row_no <= if(tight, n - 2, a) THEN 'train'
            WHEN row_no <= if(tight, n - 1, b) THEN 'validation' ELSE 'test' END AS split
FROM sized
JOIN pre_lap_features USING (session_id, car_id, lap_number)
JOIN lap_history_features USING (session_id, car_id, lap_number)
