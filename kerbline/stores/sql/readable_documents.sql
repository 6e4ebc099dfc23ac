-- The stored events without connection tests, with their times and numbers parsed.
WITH texts AS (
    SELECT *,
           regexp_extract(event_time,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['clock', 'sign', 'hours', 'minutes']) AS parts,
           [if(regexp_full_match(x, '[0-9eE.+ -]+') AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), 0)
            FOR x IN [speed, g_force, torque]] AS numbers
    FROM store_events
    WHERE ping IS NULL
)
SELECT doc_id, event_id, car_id, tire_wear, numbers[1] AS speed, numbers[2] AS g_force, numbers[3] AS torque,
       try_cast(parts['clock'] AS TIMESTAMP) - to_minutes(coalesce(
           try_cast(parts['sign'] || parts['hours'] AS INT) * 60 + try_cast(parts['sign'] || parts['minutes'] AS INT),
                  0)) AS event_ts
FROM texts
