SELECT DISTINCT id, extract_date, column_name, raw_value
FROM entry_changes UNPIVOT (raw_value FOR column_name IN (entryDate, createdAt, updatedAt))
WHERE CASE WHEN column_name = 'entryDate'
           THEN NOT regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2}') OR try_cast(raw_value AS DATE) IS NULL
           ELSE NOT regexp_full_match(
                    raw_value, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?[+-]\d{2}:\d{2}'
                ) OR try_cast(raw_value AS TIMESTAMPTZ) IS NULL
      END
