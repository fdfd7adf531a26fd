WITH raw AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date FROM price_snapshots), s AS (SELECT * FROM raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw))
SELECT CAST(row_number() OVER (
           ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST,
                    coin_id ASC NULLS LAST, fetched_at ASC NULLS LAST, coin_name ASC NULLS LAST,
                    symbol ASC NULLS LAST, price_usd ASC NULLS LAST, market_cap_rank ASC NULLS LAST,
                    volume_24h ASC NULLS LAST, price_change_24h ASC NULLS LAST
       ) AS INTEGER) AS position,
       coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h, fetched_at
FROM s
