-- The mean and spread of each feature in the train rows.
-- uses: feature_values
SELECT feature, count(DISTINCT amount) > 1 AS kept, avg(amount) AS train_mean,
       if(kept, stddev_pop(amount), 0) AS train_std
FROM (SELECT feature, if(isfinite(amount), amount, 0) AS amount FROM feature_values WHERE split = 'train')
GROUP BY feature
