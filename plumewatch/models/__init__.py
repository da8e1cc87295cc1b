"""Models fitted to readings: baselines, calibration, forecasts, faults and profiles."""
