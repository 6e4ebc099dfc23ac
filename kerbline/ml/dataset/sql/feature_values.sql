-- One row per event and feature, the lap number included.
-- uses: ml_dataset_build
SELECT event_id, session_id, split, feature, amount
FROM (SELECT * EXCLUDE (car_id, driver_id, event_ts) REPLACE (lap_number::DOUBLE AS lap_number) FROM ml_dataset_build)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (event_id, session_id, split))))
