-- uses: model_rows, foreign_keys
SELECT child.*, count(*) AS orphan_rows
FROM (
    SELECT model, column_name, parent_model, cells ->> column_name AS missing_value
    FROM model_rows JOIN foreign_keys USING (model)
) child
ANTI JOIN (SELECT model, cells ->> key_column AS key_value FROM model_rows) parent
    ON parent.model = child.parent_model AND parent.key_value = child.missing_value
WHERE missing_value IS NOT NULL
GROUP BY ALL
