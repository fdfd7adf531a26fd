WITH raw AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date FROM price_snapshots)
SELECT snapshot_date, coin_name, sum(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END) AS market_cap
FROM raw GROUP BY snapshot_date, coin_name
