SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h, fetched_at FROM price_snapshots p
WHERE p.coin_id IN (SELECT coin_id FROM watchlist WHERE list_name = 'core')
