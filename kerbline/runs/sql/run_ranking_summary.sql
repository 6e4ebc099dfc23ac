-- The runs and the leader of each race.
-- uses: run_verdicts, run_ranking
SELECT race_id, count(*) AS total_runs, count(*) FILTER (valid) AS valid_runs,
       count(*) FILTER (NOT valid) AS excluded_runs,
       leader.plan_id AS leader_plan_id, total_race_time_sec AS leader_time_sec
FROM run_verdicts LEFT JOIN (FROM run_ranking WHERE plan_rank = 1) AS leader USING (race_id)
GROUP BY ALL
