"""Detect anomalous events with an isolation forest and compare against a z-score baseline."""
