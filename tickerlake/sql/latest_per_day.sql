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
)
SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h,
       price_change_24h, fetched_at, full_date
FROM lpd
