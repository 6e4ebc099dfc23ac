-- Projected wear and remaining tire life at every accepted message.
-- uses: tracked_messages
SELECT msg_partition, msg_offset, session_id, car_id, stint_lap,
       greatest(0.5, list_max(wear) / laps) AS wear_rate_per_lap,
       if(list_max(wear) >= 70, 0, floor((70 - list_max(wear)) / wear_rate_per_lap))::INT AS remaining_life_laps,
       least(100, wear[1] + 10 * (wear[1] / laps)) AS projected_wear_fl,
       least(100, wear[2] + 10 * (wear[2] / laps)) AS projected_wear_fr,
       least(100, wear[3] + 10 * (wear[3] / laps)) AS projected_wear_rl,
       least(100, wear[4] + 10 * (wear[4] / laps)) AS projected_wear_rr
FROM (SELECT *, tires.tire_wear AS wear, greatest(1, stint_lap) AS laps FROM tracked_messages)
