"""Event, session and anomaly document stores, with idempotent loads and dashboard views."""
