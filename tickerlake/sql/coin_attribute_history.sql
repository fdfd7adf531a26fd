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
ch AS (
    SELECT coin_id, coin_name, symbol, full_date,
           lag(coin_name) OVER w AS prev_name, lag(symbol) OVER w AS prev_symbol,
           lag(full_date) OVER w AS prev_date
    FROM lpd WINDOW w AS (PARTITION BY coin_id ORDER BY full_date)
)
SELECT coin_id, coin_name, symbol, full_date AS valid_from,
       lead(full_date) OVER (PARTITION BY coin_id ORDER BY full_date) AS valid_to,
       lead(full_date) OVER (PARTITION BY coin_id ORDER BY full_date) IS NULL AS is_current
FROM ch
WHERE prev_date IS NULL OR prev_name IS DISTINCT FROM coin_name OR prev_symbol IS DISTINCT FROM symbol
