"""Medallion data lake: Bronze holds raw events, Silver cleaned events, and Gold aggregates."""
