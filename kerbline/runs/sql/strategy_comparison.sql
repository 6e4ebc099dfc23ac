-- The four best runs of each race lap by lap.
-- uses: leaderboard_lap_traces
SELECT race_id, plan_rank, race_lap, plan_id, compound, fuel_remaining_kg, avg_tire_wear, cum_time_sec,
       round(cum_time_sec - first_value(cum_time_sec) OVER (PARTITION BY race_id, race_lap ORDER BY plan_rank), 3)
           AS gap_to_leader_sec
FROM leaderboard_lap_traces
WHERE plan_rank <= 4
