"""Race-car telemetry and race-plan analytics on Apache Spark."""

__version__ = "1.0.0"
