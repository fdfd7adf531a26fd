WITH raw AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date FROM price_snapshots)
SELECT snapshot_date,
       coalesce(sum(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END), 0.0) AS total_market_cap
FROM raw GROUP BY snapshot_date
