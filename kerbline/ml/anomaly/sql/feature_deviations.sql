-- The absolute z of every kept feature of every event.
-- uses: feature_values, anomaly_feature_scaling
SELECT event_id, session_id, split, feature, abs((if(isfinite(amount), amount, 0) - train_mean) / train_std) AS abs_z
FROM feature_values JOIN anomaly_feature_scaling USING (feature)
WHERE kept
