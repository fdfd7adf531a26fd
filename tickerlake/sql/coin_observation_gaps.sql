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
),
d AS (
    SELECT coin_id, full_date, lag(full_date) OVER (PARTITION BY coin_id ORDER BY full_date) AS prev
    FROM fct WHERE coin_id IS NOT NULL
)
SELECT coin_id, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(full_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, full_date) - 1 AS INTEGER) AS missing_days
FROM d WHERE date_diff('day', prev, full_date) > 1
