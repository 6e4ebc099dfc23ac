-- Impossible values in single lap records.
-- uses: checked_records
WITH listed AS (
    SELECT plan_id, record_no, race_lap, list_concat(
        [CASE WHEN NOT isfinite(fuel) THEN 'FUEL NUMERICAL_ANOMALY_NAN'
               WHEN fuel < 0 THEN 'FUEL FUEL_DEPLETED_ON_LAP' END,
         CASE WHEN NOT isfinite(lap_sec) THEN 'LAP NUMERICAL_ANOMALY_NAN' WHEN lap_sec = 0 THEN 'LAP ZERO_LAP_TIME'
              WHEN lap_sec < 0 THEN 'LAP NEGATIVE_LAP_TIME' END,
         CASE WHEN record_no > min(record_no) OVER (PARTITION BY plan_id, race_lap) THEN 'LAP DUPLICATE_LAP_RECORD' END,
         CASE WHEN race_lap != record_no THEN 'LAP MISSING_LAP_RECORD' END,
         CASE WHEN record_no > 1 AND isfinite(lap_sec + pit_sec) AND lap_sec + pit_sec <= 0
              THEN 'LAP NON_MONOTONIC_RACE_TIME' END],
        [CASE WHEN NOT isfinite(x) THEN 'TIRE NUMERICAL_ANOMALY_NAN' WHEN x < 0 THEN 'TIRE INVALID_TIRE_WEAR'
              WHEN x > max_tire_wear THEN 'TIRE TIRE_WEAR_EXCEEDED_ON_LAP' END FOR x IN wear],
        [CASE WHEN NOT isfinite(x) THEN 'TIRE NUMERICAL_ANOMALY_NAN' WHEN x < 0 THEN 'TIRE NEGATIVE_DEGRADATION' END
         FOR x IN degradation]) AS findings
    FROM checked_records
)
SELECT plan_id, record_no, split_part(finding, ' ', 1) AS category, split_part(finding, ' ', 2) AS constraint_id,
       if(constraint_id IN ('NEGATIVE_DEGRADATION', 'NON_MONOTONIC_RACE_TIME'), 'HIGH', 'CRITICAL') AS severity,
       if(constraint_id = 'MISSING_LAP_RECORD', record_no, race_lap) AS lap_number
FROM (SELECT *, unnest(findings) AS finding FROM listed)
WHERE finding IS NOT NULL
