-- Every legal plan with its id.
-- uses: enumerated_stints
SELECT race_id, canonical_key, 'SCN_' || left(sha256(race_id || '::' || canonical_key), 12) AS scenario_id,
       stops AS number_of_stops
FROM enumerated_stints
WHERE stint_number = 1
