"""City and country climate statistics, from hourly to yearly granularity."""
