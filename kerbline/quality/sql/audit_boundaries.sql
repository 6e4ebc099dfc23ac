-- Impossible readings per check.
WITH counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (telemetry.speed NOT BETWEEN 0 AND 400) AS speed,
           count(*) FILTER (telemetry.rpm NOT BETWEEN 0 AND 20000) AS rpm,
           count(*) FILTER (telemetry.gear NOT BETWEEN -1 AND 8) AS gear,
           count(*) FILTER (throttle NOT BETWEEN 0 AND 100) AS throttle,
           count(*) FILTER (brake NOT BETWEEN 0 AND 100) AS brake,
           count(*) FILTER (fuel_level < 0) AS fuel_level,
           count(*) FILTER (coalesce(len(tires.tire_wear), 0) != 4) AS tire_wear_length,
           coalesce(sum(len(tires.tire_wear) - len([x FOR x IN tires.tire_wear IF x BETWEEN 0 AND 100])), 0)::BIGINT
               AS tire_wear_bounds
    FROM bronze_events
)
SELECT check_name, violation_count,
       greatest(0, 100 * (total - sum(violation_count) OVER ()) / nullif(total, 0)) AS boundary_compliance_pct
FROM counts UNPIVOT (violation_count FOR check_name IN (COLUMNS(* EXCLUDE (total))))
