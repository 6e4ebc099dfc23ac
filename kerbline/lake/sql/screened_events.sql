-- The events of all three feeds, each with the reason for which Silver rejects it, if any.
-- uses: json_events
WITH landed AS (
    SELECT 'table' AS feed, * FROM bronze_events
    UNION ALL BY NAME
    SELECT * EXCLUDE (doc, body) FROM json_events WHERE feed = 'lines' OR event_id != ''
), timed AS (
    SELECT *,
           regexp_extract(event_time,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['clock', 'sign', 'hours', 'minutes']) AS parts,
           try_cast(parts['clock'] AS TIMESTAMP) - to_minutes(coalesce(
               try_cast(parts['sign'] || parts['hours'] AS INT) * 60 + try_cast(parts['sign'] || parts['minutes']
                      AS INT), 0))
               AS event_ts
    FROM landed
), checked AS (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(event_id, ''), '[ \t\n\v\f\r]*') THEN 'missing_event_id'
        WHEN regexp_full_match(coalesce(session_id, ''), '[ \t\n\v\f\r]*') THEN 'missing_session_id'
        WHEN regexp_full_match(coalesce(car_id, ''), '[ \t\n\v\f\r]*') THEN 'missing_car_id'
        WHEN regexp_full_match(coalesce(event_time, ''), '[ \t\n\v\f\r]*') THEN 'missing_event_time'
        WHEN event_ts IS NULL THEN 'bad_event_time'
        WHEN NOT isnan(throttle) AND throttle NOT BETWEEN 0 AND 100 THEN 'throttle'
        WHEN NOT isnan(brake) AND brake NOT BETWEEN 0 AND 100 THEN 'brake'
        WHEN NOT isnan(fuel_level) AND fuel_level NOT BETWEEN 0 AND 150 THEN 'fuel_level'
        WHEN NOT isnan(telemetry.speed) AND telemetry.speed NOT BETWEEN 0 AND 450 THEN 'speed'
        WHEN NOT isnan(telemetry.rpm) AND telemetry.rpm NOT BETWEEN 0 AND 22000 THEN 'rpm'
        WHEN len(tires.tire_temp) > 0 AND (len(tires.tire_temp) != 4
            OR len([x FOR x IN tires.tire_temp IF x BETWEEN -20 AND 250]) != 4) THEN 'tire_temp'
        WHEN len(tires.tire_wear) > 0 AND (len(tires.tire_wear) != 4
            OR len([x FOR x IN tires.tire_wear IF x BETWEEN 0 AND 100]) != 4) THEN 'tire_wear'
    END AS fault
    FROM timed
)
SELECT *, coalesce(fault, CASE WHEN arrival_seq > min(arrival_seq) OVER (PARTITION BY feed, event_id, fault)
                               THEN 'duplicate' END) AS reason
FROM checked
