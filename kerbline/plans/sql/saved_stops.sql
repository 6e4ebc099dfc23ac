-- One row per stop of a saved plan, with its place in the list.
SELECT plan_id, place,
       pit.* REPLACE (upper(pit.compound_before) AS compound_before, upper(pit.compound_after) AS compound_after)
FROM (SELECT plan_id, unnest(pit_stops) AS pit, generate_subscripts(pit_stops, 1) AS place FROM race_plans)
