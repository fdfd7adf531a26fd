SELECT symbol, count(DISTINCT coin_id) AS coin_ids
FROM price_snapshots WHERE symbol IS NOT NULL AND coin_id IS NOT NULL
GROUP BY symbol HAVING count(DISTINCT coin_id) > 1
