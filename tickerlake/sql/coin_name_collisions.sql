SELECT coin_name, count(DISTINCT coin_id) AS coin_ids
FROM price_snapshots WHERE coin_name IS NOT NULL AND coin_id IS NOT NULL
GROUP BY coin_name HAVING count(DISTINCT coin_id) > 1
