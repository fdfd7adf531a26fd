WITH g AS (SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h, fetched_at, count(*) AS n FROM price_snapshots WHERE coin_id IS NOT NULL GROUP BY ALL)
SELECT coin_id, fetched_at, sum(n) AS row_count, count(*) AS variants
FROM g GROUP BY coin_id, fetched_at HAVING count(*) > 1
