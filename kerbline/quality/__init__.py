"""Data quality audits and statistics for raw events, including invalid and duplicate events."""
