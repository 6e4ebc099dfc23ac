-- Every legal list of pit laps of every usable race, found one stop at a time.
-- uses: usable_races
WITH RECURSIVE grids AS (
    SELECT race_id, stops, min_stint_laps, total_laps - min_stint_laps AS latest,
           coalesce(pit_step_laps, greatest(if(total_laps <= 30, 1, if(total_laps <= 70, 2, 5)), if(stops > 2, 4, 1)))
               AS step,
           list_distinct(list_append(generate_series(min_stint_laps, latest, step), latest)) AS grid
    FROM (SELECT *, unnest(generate_series(0, least(max_stops, total_laps))) AS stops FROM usable_races)
), chosen AS (
    SELECT *, []::BIGINT[] AS pit_laps FROM grids
    UNION ALL
    SELECT * EXCLUDE (lap) REPLACE (list_append(pit_laps, lap) AS pit_laps)
    FROM (SELECT *, unnest(grid) AS lap FROM chosen WHERE len(pit_laps) < stops)
    WHERE lap - coalesce(pit_laps[-1], 0) >= min_stint_laps
)
SELECT race_id, stops::INT AS stops, step, pit_laps FROM chosen WHERE len(pit_laps) = stops
