-- uses: source_rows
SELECT table_name, count(*) AS row_count FROM source_rows GROUP BY table_name
