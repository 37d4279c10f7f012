SELECT * FROM $weather_batch_run
