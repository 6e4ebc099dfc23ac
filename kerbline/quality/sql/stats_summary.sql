-- Exact statistics per measure.
-- uses: raw_measures
SELECT measure, count(*) AS value_count, min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value, stddev_samp(amount) AS std_value,
       quantile_cont(amount, 0.05) AS p5, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.95) AS p95
FROM raw_measures
GROUP BY measure
