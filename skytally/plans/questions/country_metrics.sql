SELECT * EXCLUDE (samples) FROM $monthly_temperature_stats
