SELECT coin_id, coin_name, symbol FROM (
    SELECT *, row_number() OVER (
        PARTITION BY coin_id
        ORDER BY fetched_at DESC, coin_name DESC NULLS LAST, symbol DESC NULLS LAST,
                 price_usd DESC NULLS LAST, market_cap DESC NULLS LAST,
                 market_cap_rank DESC NULLS LAST, volume_24h DESC NULLS LAST,
                 price_change_24h DESC NULLS LAST
    ) AS rn
    FROM price_snapshots
) WHERE rn = 1
