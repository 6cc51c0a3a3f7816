-- uses: source_cells
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count,
       count(*) FILTER (cell IN ('None', 'nan', 'NaT', 'NULL')) AS null_word_count,
       max(length(cell)) AS max_length,
       count(DISTINCT cell) AS distinct_values
FROM source_cells
GROUP BY ALL
