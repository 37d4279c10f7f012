SELECT datetime, city, text AS value, parsed_rows.value AS number
FROM parsed_rows
WHERE layout = 'normalized' AND dataset = 'temperature'
