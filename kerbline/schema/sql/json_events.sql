-- The JSON objects as typed events. The JSON text of a number, and of nothing else, casts to a double.
-- uses: json_inputs
SELECT *,
       doc ->> 'event_id' AS event_id,
       nullif(doc ->> 'session_id', '') AS session_id,
       doc ->> 'car_id' AS car_id,
       doc ->> 'team' AS team,
       doc ->> 'driver_id' AS driver_id,
       doc ->> 'timestamp' AS event_time,
       coalesce(left(nullif(event_time, ''), 10), strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d'))
           AS event_date,
       CASE WHEN try_cast((doc -> 'lap_number')::VARCHAR AS DOUBLE) % 1 = 0
            THEN try_cast(doc ->> 'lap_number' AS INT) END AS lap_number,
       try_cast((doc -> 'throttle')::VARCHAR AS DOUBLE) AS throttle,
       try_cast((doc -> 'brake')::VARCHAR AS DOUBLE) AS brake,
       try_cast((doc -> 'fuel_level')::VARCHAR AS DOUBLE) AS fuel_level,
       try_cast((doc -> 'speed')::VARCHAR AS DOUBLE) AS speed,
       try_cast((doc -> 'g_force')::VARCHAR AS DOUBLE) AS g_force,
       CASE WHEN json_type(doc, 'telemetry') = 'OBJECT' THEN {
           speed: try_cast((doc -> '$.telemetry.speed')::VARCHAR AS DOUBLE),
           rpm: try_cast((doc -> '$.telemetry.rpm')::VARCHAR AS DOUBLE),
           g_force: try_cast((doc -> '$.telemetry.g_force')::VARCHAR AS DOUBLE)
       } END AS telemetry,
       {downforce: try_cast((doc -> '$.aerodynamics.downforce')::VARCHAR AS DOUBLE)} AS aerodynamics,
       {
           tire_temp: CASE WHEN json_type(doc, '$.tires.tire_temp') = 'ARRAY'
               THEN [try_cast(x::VARCHAR AS DOUBLE) FOR x IN json_extract(doc, '$.tires.tire_temp[*]')] END,
           tire_wear: CASE WHEN json_type(doc, '$.tires.tire_wear') = 'ARRAY'
               THEN [try_cast(x::VARCHAR AS DOUBLE) FOR x IN json_extract(doc, '$.tires.tire_wear[*]')] END
       } AS tires,
       (doc -> 'anomaly_flag')::VARCHAR = 'true' AS anomaly_flag,
       doc ->> 'active_anomalies' AS active_anomalies
FROM json_inputs
WHERE doc IS NOT NULL
