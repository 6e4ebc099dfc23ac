"""Auditing, ranking and reporting for runs of saved plans produced by an external pace model."""
