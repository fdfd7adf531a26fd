WITH v AS (SELECT DISTINCT coin_id, coin_name, symbol FROM price_snapshots WHERE coin_id IS NOT NULL)
SELECT coin_id, count(*) AS variants,
       count(DISTINCT coin_name) + max(CASE WHEN coin_name IS NULL THEN 1 ELSE 0 END) AS names,
       count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS symbols
FROM v GROUP BY coin_id HAVING count(*) > 1
