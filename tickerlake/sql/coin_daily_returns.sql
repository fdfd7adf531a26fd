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
), s AS (
    SELECT coin_id, full_date,
           CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS close,
           lag(full_date) OVER (PARTITION BY coin_id ORDER BY full_date) AS previous_date,
           lag(CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END) OVER (PARTITION BY coin_id ORDER BY full_date) AS previous_close
    FROM lpd WHERE coin_id IS NOT NULL
)
SELECT coin_id, full_date, previous_date,
       CAST(date_diff('day', previous_date, full_date) AS INTEGER) AS days_between,
       close, previous_close,
       CASE WHEN previous_close <> 0 THEN (close / previous_close - 1) * 100 END AS return_pct
FROM s WHERE previous_date IS NOT NULL
