-- The leaderboards under five filters.
-- uses: run_ranking
WITH tested AS (
    SELECT *, plan_rank <= 5 AS top, contains(canonical_key, 'HARD:') AS search, pit_stop_count = 1 AS one_stop,
           warning_count > 0 AS warned, top AND search AND one_stop AND warned AS combined
    FROM run_ranking
)
SELECT view_name, race_id, plan_rank, plan_id, canonical_key,
       if(delta_to_leader_sec = 0, '0.000', printf('+%.3f', delta_to_leader_sec)) AS delta_text
FROM tested UNPIVOT (passes FOR view_name IN (top, search, one_stop, warned, combined))
WHERE passes
