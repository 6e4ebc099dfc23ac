-- The session store after a load.
-- uses: valid_lines
WITH loaded AS (
    SELECT session_id,
           first(car_id ORDER BY line_id) AS car_id,
           first(team ORDER BY line_id) AS team,
           first(driver_id ORDER BY line_id) AS driver_id,
           first(coalesce(doc ->> 'session_type', 'RACE') ORDER BY line_id) AS session_type,
           first(coalesce(doc ->> 'scenario', 'RACE_DRY') ORDER BY line_id) AS scenario,
           min(nullif(event_time, '')) AS started_at,
           max(nullif(event_time, '')) AS ended_at,
           max(coalesce(lap_number, 1)) AS laps_completed
    FROM valid_lines
    GROUP BY session_id
)
SELECT *, if(session_id IN (SELECT session_id FROM store_sessions), 'updated', 'inserted') AS merge_action FROM loaded
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM store_sessions ANTI JOIN loaded USING (session_id)
