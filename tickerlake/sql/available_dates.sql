SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date FROM price_snapshots)
