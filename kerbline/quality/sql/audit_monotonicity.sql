-- Steps in arrival order where time, fuel or wear run the wrong way.
WITH steps AS (
    SELECT event_time, coalesce(fuel_level, 0) AS fuel, coalesce(tires.tire_wear[1], 0) AS wear,
           lag(event_time) OVER arrival AS time_before,
           lag(fuel) OVER arrival AS fuel_before,
           lag(wear) OVER arrival AS wear_before
    FROM bronze_events
    WINDOW arrival AS (PARTITION BY session_id ORDER BY arrival_seq)
    QUALIFY row_number() OVER arrival > 1
)
SELECT count(*) AS total_checks,
       count(*) FILTER (event_time <= time_before) AS timestamp_violations,
       count(*) FILTER (NOT isnan(fuel) AND NOT isnan(fuel_before) AND fuel > fuel_before) AS fuel_violations,
       count(*) FILTER (NOT isnan(wear) AND NOT isnan(wear_before) AND wear < wear_before) AS wear_violations,
       coalesce(100 * (1 - (timestamp_violations + fuel_violations + wear_violations) / nullif(3 * total_checks, 0)),
              100)
           AS monotonicity_compliance_pct
FROM steps
