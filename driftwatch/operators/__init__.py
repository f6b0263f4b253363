"""Reusable DataFrame operators the monitoring jobs are composed of."""
