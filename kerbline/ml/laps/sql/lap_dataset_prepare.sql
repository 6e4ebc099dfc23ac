-- Every lap's features, scaled by the train laps.
-- uses: split_laps
WITH amounts AS (
    FROM (SELECT * EXCLUDE (lap_time_sec) REPLACE (lap_number::DOUBLE AS lap_number), lap_number AS lap FROM split_laps)
    UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE (session_id, car_id, lap, split))))
), fitted AS (
    SELECT feature, median(amount) AS train_median, avg(amount) AS center,
           if(count(DISTINCT round(amount, 9)) > 1, stddev_pop(amount), 1) AS spread
    FROM amounts
    WHERE split = 'train'
    GROUP BY feature
)
SELECT session_id, car_id, lap AS lap_number, feature, split, train_median, (amount - center) / spread AS scaled_value
FROM amounts JOIN fitted USING (feature)
