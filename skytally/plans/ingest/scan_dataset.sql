SELECT unnest(['avro', 'csv']) AS format, city, utc_time, value FROM readings WHERE dataset = 'humidity'
