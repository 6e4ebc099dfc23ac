-- The horizon pairs with their recent wear and their split.
-- uses: wear_horizon_pairs
WITH sized AS (
    SELECT *, row_number() OVER (ORDER BY session_id, event_ts, event_id) AS row_no, count(*) OVER () AS n,
           round_even(n * 70 / 100, 0) AS a, a + round_even(n * 15 / 100, 0) AS b, b >= n AND n > 2 AS tight,
           [tire_wear_fl, tire_wear_fr, tire_wear_rl, tire_wear_rr] AS wear,
           [tire_temp_fl, tire_temp_fr, tire_temp_rl, tire_temp_rr] AS heat
    FROM wear_horizon_pairs
)
SELECT event_id, session_id, car_id,
       CASE WHEN row_no <= if(tight, n - 2, a) THEN 'train'
            WHEN row_no <= if(tight, n - 1, b) THEN 'validation' ELSE 'test' END AS split,
       COLUMNS('^(tire_wear|future_wear_delta)_..$'),
       list_avg(wear) AS tire_wear_avg, list_max(wear) AS tire_wear_max,
       list_avg(heat) AS tire_temp_avg, list_max(heat) AS tire_temp_max,
       greatest(0, tire_wear_fl - lag(tire_wear_fl, 5) OVER timeline) AS previous_wear_delta_fl,
       greatest(0, tire_wear_fr - lag(tire_wear_fr, 5) OVER timeline) AS previous_wear_delta_fr,
       greatest(0, tire_wear_rl - lag(tire_wear_rl, 5) OVER timeline) AS previous_wear_delta_rl,
       greatest(0, tire_wear_rr - lag(tire_wear_rr, 5) OVER timeline) AS previous_wear_delta_rr
FROM sized
WINDOW timeline AS (PARTITION BY session_id ORDER BY row_no)
