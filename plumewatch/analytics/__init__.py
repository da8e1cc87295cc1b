"""Alerts and reports computed from typed readings."""
