-- The errors of the mean and of the previous lap as predictions.
-- uses: split_laps
WITH errors AS (
    SELECT 'mean_baseline' AS model_name, split, lap_time_sec AS y,
           (SELECT avg(lap_time_sec) FROM split_laps WHERE split = 'train') - y AS e
    FROM split_laps
    UNION ALL
    SELECT 'previous_lap_baseline', split, lap_time_sec, previous_lap_time_sec - lap_time_sec FROM split_laps
)
SELECT model_name, split, count(*) AS row_count, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       if(var_pop(y) <= 1e-9, 1, 1 - sum(e * e) / (var_pop(y) * count(*))) AS r2,
       100 * avg(abs(e / y)) FILTER (y != 0) AS mape
FROM errors
GROUP BY model_name, split
