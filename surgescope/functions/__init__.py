"""Column expressions for event time and the detector's step function."""
