-- Readings, peaks, indices and tire status per car.
-- uses: readable_documents
WITH recent AS (
    FROM readable_documents WHERE car_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY doc_id DESC) <= 1000
), latest AS (
    SELECT *, max(speed) OVER car AS top_speed, max(torque) OVER car AS max_torque, max(g_force) OVER car AS max_g,
           if(len(tire_wear) >= 4, [if(isfinite(x), x, 0) FOR x IN tire_wear[1:4]], [0, 0, 0, 0]) AS wear
    FROM recent
    WINDOW car AS (PARTITION BY car_id)
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY event_ts DESC NULLS LAST, doc_id DESC) = 1
)
SELECT car_id, doc_id AS latest_doc_id, speed, g_force, torque, list_avg(wear) AS avg_wear,
       top_speed, max_torque, max_g,
       least(100, g_force / 3.2 * 100) AS agility,
       least(100, top_speed / 350 * 100) AS speed_index,
       least(100, max_torque / 900 * 100) AS power_index,
       greatest(0, 100 - 8 * g_force) AS stability,
       greatest(0, 100 - avg_wear) AS stamina,
       [90 + 0.4 * x FOR x IN wear] AS estimated_temps,
       [22 + 0.04 * x FOR x IN wear] AS estimated_pressures,
       CASE WHEN greatest(wear[1], wear[2]) > 50 THEN 'front_critical'
            WHEN abs(wear[1] - wear[3]) > 15 THEN 'asymmetric' ELSE 'nominal' END AS tire_status
FROM latest
