SELECT max(CAST(timezone('UTC', fetched_at) AS DATE)) AS latest_date FROM price_snapshots
