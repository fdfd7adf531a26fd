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
t AS (
    SELECT full_date, coalesce(sum(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END), 0.0) AS total
    FROM fct GROUP BY full_date
)
SELECT f.full_date, f.coin_id, f.market_cap,
       CASE WHEN t.total = 0 THEN NULL ELSE f.market_cap / t.total END AS share
FROM fct f JOIN t USING (full_date)
WHERE f.coin_id IS NOT NULL AND f.market_cap IS NOT NULL AND NOT isnan(f.market_cap)
