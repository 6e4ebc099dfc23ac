-- The first key in which each ranked run differs from the one ahead.
-- uses: run_ranking
SELECT run.race_id, run.plan_rank, run.plan_id,
       CASE WHEN run.plan_rank = 1 THEN 'leader'
            WHEN run.total_race_time_sec > ahead.total_race_time_sec THEN 'race_time'
            WHEN run.pit_stop_count > ahead.pit_stop_count THEN 'stops'
            WHEN run.final_fuel_kg < ahead.final_fuel_kg THEN 'fuel_left'
            WHEN round(run.avg_final_tire_wear_pct, 6) > round(ahead.avg_final_tire_wear_pct, 6) THEN 'tire_wear'
            WHEN run.canonical_key > ahead.canonical_key THEN 'canonical_key'
            ELSE 'plan_id' END AS decided_by,
       coalesce(run.total_race_time_sec - ahead.total_race_time_sec, 0) AS interval_sec
FROM run_ranking AS run
LEFT JOIN run_ranking AS ahead ON ahead.race_id = run.race_id AND ahead.plan_rank = run.plan_rank - 1
