-- Fuel margin, most worn wheel and wear balance of every valid run.
-- uses: checked_runs, checked_records, run_verdicts
WITH sides AS (
    SELECT *, (wear[1] + wear[2]) / 2 AS front, (wear[3] + wear[4]) / 2 AS rear,
           (wear[1] + wear[3]) / 2 AS lefts, (wear[2] + wear[4]) / 2 AS rights
    FROM checked_runs JOIN run_verdicts USING (plan_id) JOIN checked_records USING (plan_id)
    WHERE valid AND is_last
)
SELECT plan_id, greatest(0, starting_fuel - final_fuel_kg) / total_laps AS burn_kg_per_lap,
       final_fuel_kg - 1 AS fuel_margin_kg,
       CASE WHEN fuel_margin_kg >= 1 THEN 'SAFE' WHEN fuel_margin_kg >= 0 THEN 'CAUTION'
              ELSE 'CRITICAL' END AS fuel_status,
       list_max(wear) AS max_wheel_wear,
       ['FL', 'FR', 'RL', 'RR'][list_position(wear, max_wheel_wear)] AS most_worn_wheel,
       CASE WHEN max_wheel_wear >= 85 THEN 'CRITICAL' WHEN max_wheel_wear >= 75 THEN 'WARNING'
              ELSE 'NORMAL' END AS wear_alert,
       front - rear AS front_rear_delta, if(front = 0 AND rear = 0, 1, front / nullif(rear, 0)) AS front_rear_ratio,
       lefts - rights AS left_right_delta,
              if(lefts = 0 AND rights = 0, 1, lefts / nullif(rights, 0)) AS left_right_ratio,
       abs(round(front_rear_delta, 6)) > 5 OR abs(round(left_right_delta, 6)) > 5 AS is_imbalanced
FROM sides
