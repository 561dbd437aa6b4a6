"""Probe health, calibration, placement and coverage."""
