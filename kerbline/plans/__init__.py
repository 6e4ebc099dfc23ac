"""Tire plans: validate saved plans, enumerate candidates, project them and find the fastest."""
