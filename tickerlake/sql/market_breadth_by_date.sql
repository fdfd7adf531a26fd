WITH lpd AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS full_date,
               row_number() OVER (
                   PARTITION BY coin_id, CAST(timezone('UTC', fetched_at) AS DATE)
                   ORDER BY fetched_at DESC, coin_name DESC NULLS LAST, symbol DESC NULLS LAST,
                            price_usd DESC NULLS LAST, market_cap DESC NULLS LAST,
                            market_cap_rank DESC NULLS LAST, volume_24h DESC NULLS LAST,
                            price_change_24h DESC NULLS LAST
               ) AS rn
        FROM price_snapshots
    ) WHERE rn = 1
), fct AS (
    SELECT coin_id, full_date, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h
    FROM lpd
)
SELECT full_date,
       count(coin_id) AS coins,
       count(*) FILTER (WHERE coin_id IS NOT NULL AND price_change_24h > 0 AND NOT isnan(price_change_24h)) AS advancing,
       count(*) FILTER (WHERE coin_id IS NOT NULL AND price_change_24h < 0) AS declining,
       count(*) FILTER (WHERE coin_id IS NOT NULL AND price_change_24h = 0) AS unchanged,
       count(*) FILTER (WHERE coin_id IS NOT NULL AND (price_change_24h IS NULL OR isnan(price_change_24h))) AS unknown
FROM fct GROUP BY full_date
