-- Every event with its car's wear ten events later.
-- uses: silver_events
WITH paired AS (
    SELECT *, if(len(tires.tire_wear) = 4, tires.tire_wear, [0, 0, 0, 0]) AS wear,
           if(len(tires.tire_temp) = 4, tires.tire_temp, [100, 100, 100, 100]) AS heat,
           lead(wear, 10) OVER car AS later, lead(event_ts, 10) OVER car AS future_ts
    FROM silver_events
    WINDOW car AS (PARTITION BY session_id, car_id ORDER BY event_ts, event_id)
)
SELECT event_id, session_id, car_id, event_ts, future_ts,
       wear[1] AS tire_wear_fl, wear[2] AS tire_wear_fr, wear[3] AS tire_wear_rl, wear[4] AS tire_wear_rr,
       heat[1] AS tire_temp_fl, heat[2] AS tire_temp_fr, heat[3] AS tire_temp_rl, heat[4] AS tire_temp_rr,
       later[1] AS future_wear_fl, later[2] AS future_wear_fr, later[3] AS future_wear_rl, later[4] AS future_wear_rr,
       round(later[1] - wear[1], 4) AS future_wear_delta_fl, round(later[2] - wear[2], 4) AS future_wear_delta_fr,
       round(later[3] - wear[3], 4) AS future_wear_delta_rl, round(later[4] - wear[4], 4) AS future_wear_delta_rr
FROM paired
WHERE future_ts IS NOT NULL
