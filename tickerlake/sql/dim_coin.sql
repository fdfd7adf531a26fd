SELECT DISTINCT coin_id, coin_name, symbol FROM price_snapshots
