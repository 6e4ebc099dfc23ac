-- The three largest deviations of every event.
-- uses: feature_deviations
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY round(abs_z, 6) DESC, feature)::INT AS signal_rank,
       feature, abs_z
FROM feature_deviations
QUALIFY signal_rank <= 3
