-- Nulls and physical bounds per feature.
-- uses: feature_values
SELECT feature, count(*) FILTER (amount IS NULL OR isnan(amount)) AS null_count,
       min(amount) AS min_value, max(amount) AS max_value,
       min_value + 0.001 < CASE WHEN feature LIKE '%tire_temp%' THEN -20
                                WHEN feature = 'acceleration_estimate' THEN -50 ELSE 0 END AS below_bound,
       max_value - 0.001 > coalesce(MAP {
           'tire_temp_avg': 250, 'tire_temp_max': 250, 'rolling_tire_temp_5': 250, 'speed_kmh': 420,
           'rolling_speed_mean_5': 420, 'speed_ms': 116.7, 'acceleration_estimate': 50, 'aero_efficiency': 50,
           'g_force': 10, 'torque_per_rpm': 10, 'tire_stress_index': 1000, 'downforce': 30000, 'drag_coefficient': 2.5,
           'wind_speed': 200, 'downforce_per_speed': 500, 'rpm': 22000, 'torque': 2000, 'estimated_power_kw': 1500,
           'fuel_level': 150, 'elapsed_time_sec': 86400}[feature], 100) AS above_bound,
       NOT (null_count > 0 OR below_bound OR above_bound) AS passed
FROM feature_values
WHERE feature != 'lap_number'
GROUP BY feature
