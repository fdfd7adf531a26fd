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
),
s AS (
    SELECT * REPLACE (CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END AS price_change_24h)
    FROM lpd WHERE full_date = (SELECT max(full_date) FROM lpd)
)
SELECT CAST(row_number() OVER (ORDER BY price_change_24h DESC NULLS LAST, coin_id ASC NULLS LAST) AS INTEGER) AS position,
       coin_id, coin_name, symbol, price_usd, price_change_24h, market_cap_rank
FROM s
