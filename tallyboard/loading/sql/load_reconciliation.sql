-- uses: typed_entry_states, incremental_entries_load
SELECT entry_id, if(loaded IS NULL, 'missing', 'different') AS problem,
       string_agg(name, ',' ORDER BY name) FILTER (loaded IS NOT NULL) AS differing_columns
FROM (
    SELECT *, unnest(json_keys(truth)) AS name
    FROM (SELECT entry_id, to_json(arg_max(s, extract_date)) AS truth FROM typed_entry_states s GROUP BY entry_id)
    LEFT JOIN (SELECT entry_id, to_json(t) AS loaded FROM incremental_entries_load t) USING (entry_id)
)
WHERE name <> 'extract_date' AND (truth ->> name) IS DISTINCT FROM (loaded ->> name)
GROUP BY ALL
