-- Falls of the front left wear, and the length of each session.
-- uses: silver_events
WITH steps AS (
    SELECT session_id, coalesce(tires.tire_wear[1], 0) AS wear,
           wear - lag(wear) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS step
    FROM silver_events
)
SELECT session_id, count(*) AS record_count, count(*) FILTER (step < -0.000001) AS negative_wear_steps,
       negative_wear_steps = 0 AS is_monotonic, record_count > 10 AS horizon_achievable,
       min(count(*)) OVER () AS min_session_length
FROM steps
GROUP BY session_id
