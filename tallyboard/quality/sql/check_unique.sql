-- uses: model_rows
SELECT model, key_column AS column_name, cells ->> key_column AS key_value, count(*) AS occurrences
FROM model_rows
GROUP BY ALL
HAVING key_value IS NOT NULL AND occurrences > 1
