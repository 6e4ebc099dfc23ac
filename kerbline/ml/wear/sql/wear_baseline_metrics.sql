-- The errors of no wear and of recent wear as predictions.
-- uses: wear_dataset_prepare
WITH wheels AS (
    SELECT split, unnest(['FL', 'FR', 'RL', 'RR']) AS wheel,
           unnest([future_wear_delta_fl, future_wear_delta_fr, future_wear_delta_rl, future_wear_delta_rr]) AS y,
           unnest([previous_wear_delta_fl, previous_wear_delta_fr, previous_wear_delta_rl, previous_wear_delta_rr])
               AS recent
    FROM wear_dataset_prepare
), metrics AS (
    SELECT model_name, split, wheel, count(*) AS row_count, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
           if(var_pop(y) <= 1e-9, 1, 1 - sum(e * e) / (var_pop(y) * count(*))) AS r2
    FROM (SELECT *, 'zero_baseline' AS model_name, -y AS e FROM wheels
          UNION ALL SELECT *, 'previous_delta_baseline', recent - y FROM wheels)
    GROUP BY model_name, split, wheel
)
FROM metrics
UNION ALL
SELECT model_name, split, 'GLOBAL', max(row_count), avg(mae), avg(rmse), avg(r2) FROM metrics GROUP BY model_name, split
