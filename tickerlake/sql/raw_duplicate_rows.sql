SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h, fetched_at, count(*) AS copies
FROM price_snapshots GROUP BY ALL HAVING count(*) > 1
