"""Predict lap time from features available at the start of the lap."""
