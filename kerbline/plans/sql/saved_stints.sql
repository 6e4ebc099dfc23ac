-- One row per stint of a saved plan, with its position in driving order.
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY coalesce(stint.stint_number, 0), place)::INT AS pos,
       stint.* REPLACE (upper(stint.compound) AS compound)
FROM (SELECT plan_id, unnest(stints) AS stint, generate_subscripts(stints, 1) AS place FROM race_plans)
