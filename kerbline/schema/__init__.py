"""Telemetry event schema definitions and validation against event schema V1."""
