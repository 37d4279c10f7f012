SELECT DISTINCT city, utc_time, value FROM readings WHERE dataset = 'temperature'
