"""Anomaly detection, lap time and tire wear models on Silver events, all fitted on the training split only."""
