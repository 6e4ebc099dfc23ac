-- The stints of every well-formed plan with the properties of their compounds.
-- uses: tidy_plans, saved_stints, compound_properties
SELECT plan_id, pos AS stint_position, compound, end_lap - start_lap + 1 AS stint_laps,
       wear_factor, grip_factor, warmup_laps, optimum_temp,
       CASE WHEN stint_laps <= warmup_laps THEN 0 ELSE stint_laps - warmup_laps END AS warm_laps
FROM saved_stints
SEMI JOIN tidy_plans USING (plan_id)
LEFT JOIN compound_properties USING (compound)
