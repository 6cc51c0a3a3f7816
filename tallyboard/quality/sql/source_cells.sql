-- uses: source_rows
SELECT table_name, load_order, column_name, cells ->> column_name AS cell
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM source_rows)
