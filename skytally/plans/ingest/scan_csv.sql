SELECT dataset, fields[1] AS datetime, fields[2] AS city, fields[3] AS value
FROM (
    SELECT dataset, string_split(rtrim(line, ','), ',') AS fields
    FROM csv_lines
    QUALIFY line <> first_value(line) OVER (PARTITION BY dataset ORDER BY file_name, line_no)
)
WHERE len(fields) >= 3
