SELECT *, TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at FROM boards
