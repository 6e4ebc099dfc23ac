-- The lap records of every ranked run, summarized per stint.
-- uses: run_ranking, checked_runs, checked_stints, checked_records
WITH laps AS (
    SELECT checked_records.*,
           coalesce(lag(fuel) OVER (PARTITION BY plan_id ORDER BY race_lap), starting_fuel) AS fuel_before
    FROM checked_records JOIN checked_runs USING (plan_id)
)
SELECT race_id, plan_rank, plan_id, stint_number, compound, start_lap, end_lap, end_lap - start_lap + 1 AS laps,
       avg(lap_sec) AS avg_lap_sec, first(fuel_before ORDER BY race_lap) AS starting_fuel,
       last(fuel ORDER BY race_lap) AS ending_fuel, sum(fuel_before - fuel) AS fuel_consumed,
       first(list_avg(wear) ORDER BY race_lap) AS starting_wear, last(list_avg(wear) ORDER BY race_lap) AS ending_wear,
       avg(list_avg(wear)) AS avg_wear
FROM run_ranking JOIN checked_stints USING (plan_id) JOIN laps USING (plan_id)
WHERE race_lap BETWEEN start_lap AND end_lap
GROUP BY ALL
