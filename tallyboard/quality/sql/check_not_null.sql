-- uses: model_rows, required_columns
SELECT model, column_name, cells ->> key_column AS row_key, count(*) AS null_rows
FROM model_rows JOIN required_columns USING (model, key_column)
WHERE (cells ->> column_name) IS NULL
GROUP BY ALL
