WITH raw AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date FROM price_snapshots),
s AS (
    SELECT * REPLACE (CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END AS price_change_24h)
    FROM raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw)
)
SELECT CAST(row_number() OVER (
           ORDER BY price_change_24h DESC NULLS LAST, coin_id ASC NULLS LAST, fetched_at ASC NULLS LAST,
                    price_usd ASC NULLS LAST, market_cap_rank ASC NULLS LAST, coin_name ASC NULLS LAST,
                    symbol ASC NULLS LAST
       ) AS INTEGER) AS position,
       coin_name, symbol, price_usd, price_change_24h, market_cap_rank
FROM s
