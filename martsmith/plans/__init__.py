"""Query plans: functions from input DataFrames to one result DataFrame."""
