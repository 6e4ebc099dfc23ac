-- The baseline's scores, calibrated on the validation rows.
-- uses: zscore_anomaly_scores
WITH spans AS (
    SELECT *, min(baseline_z_score) FILTER (split = 'validation') OVER () AS low,
           max(baseline_z_score) FILTER (split = 'validation') OVER () AS high
    FROM zscore_anomaly_scores
), scores AS (
    SELECT event_id, split, if(high = low, 0, least(1, greatest(0, (baseline_z_score - low) / (high - low))))
        AS anomaly_score
    FROM spans
), limits AS (
    SELECT *, (SELECT quantile_cont(anomaly_score, [0.9, 0.95, 0.99]) FROM scores WHERE split = 'validation') AS starts
    FROM scores
)
SELECT event_id, split, anomaly_score,
       ['NORMAL', 'LOW', 'MEDIUM', 'HIGH'][1 + len([x FOR x IN starts IF anomaly_score >= x * (1 - 1e-9)])]
           AS anomaly_severity
FROM limits
