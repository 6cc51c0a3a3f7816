-- uses: check_castable
-- Every well-formed state of every entry that an extract saw. The full extract is older than any daily one.
SELECT *, DATE '0001-01-01' AS extract_date FROM entries
UNION BY NAME
SELECT * FROM entry_changes ANTI JOIN check_castable USING (id, extract_date)
