-- The accepted messages, each with the state of its car after it.
-- uses: valid_json_events
WITH laps AS (
    SELECT *, coalesce((doc -> 'is_in_pit')::VARCHAR = 'true', false) AS in_pit,
           max(coalesce(lap_number, 1)) OVER car AS current_lap,
           count(*) FILTER (in_pit) OVER car AS pit_visits
    FROM valid_json_events
    WHERE feed = 'messages' AND NOT json_exists(doc, '$.ping')
    WINDOW car AS (PARTITION BY session_id, car_id ORDER BY arrival_seq)
), changes AS (
    SELECT *, lag(current_lap) OVER car AS lap_before,
           coalesce(current_lap > lap_before, false) AS lap_transition,
           coalesce(last_value(if(in_pit AND json_type(doc, 'tire_compound') = 'VARCHAR',
                                  nullif(doc ->> 'tire_compound', ''), NULL) IGNORE NULLS) OVER car, 'MEDIUM')
                                         AS compound
    FROM laps
    WINDOW car AS (PARTITION BY session_id, car_id ORDER BY arrival_seq)
)
SELECT *, (if(pit_visits = 0, 1, 0) + count(*) FILTER (lap_transition AND NOT in_pit)
           OVER (PARTITION BY session_id, car_id, pit_visits ORDER BY arrival_seq))::INT AS stint_lap
FROM changes
