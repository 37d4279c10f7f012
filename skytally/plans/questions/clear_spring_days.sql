SELECT * FROM $clear_samples_per_day WHERE clear_samples >= 20
