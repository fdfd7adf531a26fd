WITH raw AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date FROM price_snapshots)
SELECT * FROM raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw)
