"""Drill-down queries that list the rows underlying a metric, from a folder of Parquet extracts.

Each query isolates one step of a model and reuses the model's code, to answer questions such
as "who is counted in this team?" or "why is this record an upgrade?".
"""
