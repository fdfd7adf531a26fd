SELECT * FROM (
    SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h, fetched_at,
           CAST(row_number() OVER (
               PARTITION BY fetched_at
               ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST,
                        coin_id ASC NULLS LAST, price_usd ASC NULLS LAST, market_cap_rank ASC NULLS LAST,
                        volume_24h ASC NULLS LAST, price_change_24h ASC NULLS LAST,
                        coin_name ASC NULLS LAST, symbol ASC NULLS LAST
           ) AS INTEGER) AS position
    FROM price_snapshots
) WHERE position BETWEEN 1 AND 100
