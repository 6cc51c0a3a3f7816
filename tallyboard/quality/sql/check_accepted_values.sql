-- uses: model_rows, coded_columns
SELECT model, column_name, cells ->> column_name AS bad_value, count(*) AS occurrences
FROM model_rows JOIN coded_columns USING (model)
WHERE NOT list_contains(accepted, cells ->> column_name)
GROUP BY ALL
