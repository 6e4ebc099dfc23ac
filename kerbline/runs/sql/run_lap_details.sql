-- The pace, pit laps and missing laps of every checked run.
-- uses: checked_runs
SELECT plan_id, count(record_no) AS record_count,
       min(lap_time_sec) FILTER (isfinite(lap_time_sec)) AS fastest_lap_sec,
       avg(lap_time_sec) FILTER (isfinite(lap_time_sec)) AS avg_lap_sec,
       avg(lap_time_sec) FILTER (isfinite(lap_time_sec) AND race_lap BETWEEN 10 AND 20) AS range_avg_lap_sec,
       coalesce(sum(pit_loss_sec) FILTER (isfinite(pit_loss_sec)), 0) AS total_pit_loss_sec,
       coalesce(list(race_lap ORDER BY record_no) FILTER (isfinite(pit_loss_sec) AND pit_loss_sec > 0), []) AS pit_laps,
       [lap::INT FOR lap IN generate_series(1, total_laps) IF NOT list_contains(list(coalesce(race_lap, 0)), lap)]
           AS missing_laps
FROM checked_runs LEFT JOIN (SELECT DISTINCT * FROM run_laps) USING (plan_id)
GROUP BY plan_id, total_laps
