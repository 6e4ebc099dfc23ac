-- One row per stint of every legal plan of the races within the limit.
-- uses: usable_races, pit_lap_lists, plan_enumeration_audit
WITH RECURSIVE sequences AS (
    SELECT race_id, stops, dry, allowed_compounds, []::VARCHAR[] AS compounds
    FROM usable_races JOIN plan_enumeration_audit USING (race_id)
    JOIN (SELECT DISTINCT race_id, stops FROM pit_lap_lists) USING (race_id)
    WHERE NOT over_limit
    UNION ALL
    SELECT * REPLACE (list_append(compounds, unnest(allowed_compounds)) AS compounds)
    FROM sequences WHERE len(compounds) <= stops
), plans AS (
    SELECT race_id, stops,
           [{stint_number: i::INT, compound: compounds[i], start_lap: (list_prepend(0, pit_laps)[i] + 1)::INT,
             end_lap: list_append(pit_laps, total_laps)[i]::INT} FOR i IN generate_series(1, stops + 1)] AS driven
    FROM sequences JOIN pit_lap_lists USING (race_id, stops) JOIN race_configs USING (race_id)
    WHERE len(compounds) = stops + 1 AND NOT (dry AND stops > 0 AND list_unique(compounds) = 1)
)
SELECT race_id, stops,
       array_to_string([s.compound || ':' || s.start_lap || '-' || s.end_lap FOR s IN driven], '|') AS canonical_key,
       unnest(driven, recursive := true)
FROM plans
