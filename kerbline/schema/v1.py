"""Event schema V1: the fields that producers declare, with their types, ranges and allowed values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A schema field identified by its dotted path. Bounds are inclusive; for `wheels` they apply to each element."""

    path: str
    kind: str
    low: float | None = None
    high: float | None = None
    required: bool = False
    non_empty: bool = False
    choices: tuple[str, ...] = ()

    @property
    def parent(self) -> str:
        """The path of the enclosing object; empty at the top level."""
        return self.path.rpartition(".")[0]


FIELDS = (
    # Identity and session
    Field("schema_version", "string", required=True, choices=("1.0",)),
    Field("session_id", "string", required=True, non_empty=True),
    Field("event_id", "string", required=True, non_empty=True),
    Field("car_id", "string", required=True, non_empty=True),
    Field("timestamp", "string", required=True),
    Field("car_name", "string"),
    Field("team", "string"),
    Field("driver_id", "string"),
    Field("driver_name", "string"),
    Field(
        "session_type",
        "string",
        choices=(
            "PRACTICE",
            "QUALIFYING",
            "RACE",
            "TEST",
            "WIND_TUNNEL",
            "BRAKE_TEST",
            "TIRE_TEST",
        ),
    ),
    Field(
        "vehicle_status", "string", choices=("IN_PIT", "ON_TRACK", "CRASHED", "RETIRED")
    ),
    # Progress
    Field("lap_number", "integer", 0),
    Field("lap_time_ms", "integer", 0),
    Field("sector_number", "integer", 1, 3),
    Field("sector_time_ms", "integer", 0),
    Field("race_position", "integer", 1, 20),
    Field("lap_progress_pct", "number", 0, 100),
    Field("distance_m", "number", 0),
    Field("pos_x", "number"),
    Field("pos_z", "number"),
    # Setup and controls
    Field("setup_downforce", "integer", 0, 100),
    Field("setup_engine_mix", "integer", 1, 10),
    Field("engine_mode", "string"),
    Field("vehicle_mass", "number", 500, 1200),
    Field("throttle", "number", 0, 100),
    Field("brake", "number", 0, 100),
    Field("steering_angle", "number", -360, 360),
    # Fuel and energy recovery
    Field("fuel_level", "number", 0, 150),
    Field("fuel_consumption_rate", "number", 0),
    Field("fuel_used", "number", 0),
    Field("ers_battery_pct", "number", 0, 100),
    Field("ers_deployment", "number", 0),
    Field("ers_recovery", "number", 0),
    # Weather
    Field("weather_state", "string", choices=("DRY", "LIGHT_RAIN", "HEAVY_RAIN")),
    Field("track_condition", "string", choices=("DRY", "DAMP", "WET")),
    Field("air_temperature", "number"),
    Field("track_temperature", "number"),
    Field("humidity", "number", 0, 100),
    Field("rain_intensity", "number", 0, 100),
    # Derived metrics computed by the car
    Field("acceleration", "number"),
    Field("average_speed", "number", 0),
    Field("braking_intensity", "number", 0, 100),
    Field("performance_index", "number", 0, 100),
    Field("tire_degradation_rate", "number", 0),
    Field("aero_efficiency", "number", 0),
    Field("tire_stress_index", "number", 0),
    Field("anomaly_flag", "boolean"),
    Field("active_anomalies", "list"),
    # Nested objects
    Field("telemetry", "object", required=True),
    Field("telemetry.speed", "number", 0, 400, required=True),
    Field("telemetry.g_force", "number", 0, 10, required=True),
    Field("telemetry.torque", "number", 0, 2000, required=True),
    Field("telemetry.pos_x", "number", required=True),
    Field("telemetry.pos_z", "number", required=True),
    Field("telemetry.rpm", "number", 0, 20000),
    Field("telemetry.engine_temperature", "number", 0, 200),
    Field("telemetry.engine_load", "number", 0, 100),
    Field("telemetry.gear", "integer", -1, 8),
    Field("aerodynamics", "object", required=True),
    Field("aerodynamics.wind_speed", "number", 0, 200, required=True),
    Field("aerodynamics.drag_coefficient", "number", 0, 2, required=True),
    Field("aerodynamics.downforce", "number", 0, 30000, required=True),
    Field("aerodynamics.wind_direction", "number", 0, 360),
    Field("aerodynamics.air_density", "number", 0.5, 2),
    Field("aerodynamics.drs_active", "boolean"),
    Field("tires", "object", required=True),
    Field("tires.tire_temp", "wheels", 0, 250, required=True),
    Field("tires.tire_wear", "wheels", 0, 100, required=True),
    Field("tires.tire_pressure", "wheels", 10, 40),
    Field(
        "tires.compound",
        "string",
        choices=("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"),
    ),
    Field("tires.tire_age_laps", "integer", 0),
    Field("tires.degradation_rate", "number", 0),
)
