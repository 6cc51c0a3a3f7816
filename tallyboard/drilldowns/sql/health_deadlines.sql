-- uses: team_entry_totals
SELECT manager_id, last_entry_at + 15 AS at_risk_on, last_entry_at + 31 AS churning_on FROM team_entry_totals
WHERE last_entry_at + 31 > DATE '2024-06-30'
