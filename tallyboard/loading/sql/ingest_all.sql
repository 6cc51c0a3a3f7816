-- uses: source_cells
SELECT table_name, load_order,
       count(*) FILTER (column_name = 'id') AS row_count,
       count(DISTINCT cell) FILTER (column_name = 'id') AS distinct_ids,
       count(*) - count(cell) AS null_cells,
       sum(length(cell))::BIGINT AS text_length
FROM source_cells
GROUP BY ALL
