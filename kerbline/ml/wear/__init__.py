"""Predict the change in each tire's wear over a horizon of future events."""
