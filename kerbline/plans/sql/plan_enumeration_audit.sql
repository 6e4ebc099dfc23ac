-- The size of each race's search space.
-- uses: usable_races, pit_lap_lists
SELECT race_id, min(step) AS pit_step,
       any_value(list_sum([len(allowed_compounds) ** (k + 1)
                 * coalesce(list_product([(total_laps - k * min_stint_laps + i) / i FOR i IN generate_series(1, k)]), 1)
                 FOR k IN generate_series(0, least(max_stops, total_laps // min_stint_laps))])) AS theoretical_count,
       sum(len(allowed_compounds) ** (stops + 1) - if(dry AND stops > 0, 3, 0)) AS candidate_count,
       candidate_count > 100000 AS over_limit, if(over_limit, 0, candidate_count)::BIGINT AS final_count
FROM usable_races JOIN pit_lap_lists USING (race_id)
GROUP BY race_id
