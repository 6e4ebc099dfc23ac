"""Default values for measures missing from a Silver table."""

# Typical on-track readings. The lap and wear models use the same defaults for training and inference.
DEFAULT_MEASURES = {
    "speed_kmh": 200.0,
    "speed_ms": 55.56,
    "acceleration_estimate": 0.0,
    "g_force": 1.0,
    "tire_temp_avg": 90.0,
    "tire_temp_max": 95.0,
    "tire_wear_avg": 5.0,
    "tire_wear_max": 6.0,
    "tire_stress_index": 50.0,
    "tire_wear_rate": 0.1,
    "downforce": 5000.0,
    "drag_coefficient": 0.7,
    "wind_speed": 10.0,
    "aero_efficiency": 3.0,
    "rpm": 11000.0,
    "torque": 400.0,
    "estimated_power_kw": 600.0,
    "fuel_remaining_pct": 100.0,
    "elapsed_time_sec": 0.0,
}
