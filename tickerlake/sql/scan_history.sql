SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h,
       price_change_24h, fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date
FROM price_snapshots
