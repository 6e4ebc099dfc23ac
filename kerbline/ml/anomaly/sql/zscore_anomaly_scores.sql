-- The largest deviation of every event.
-- uses: feature_deviations
SELECT event_id, session_id, split, max(abs_z) AS baseline_z_score, (max(abs_z) > 3)::INT AS baseline_label
FROM feature_deviations
GROUP BY ALL
