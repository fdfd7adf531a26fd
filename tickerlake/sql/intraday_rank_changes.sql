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
r AS (
    SELECT coin_id, CAST(timezone('UTC', fetched_at) AS DATE) AS full_date,
           count(DISTINCT market_cap_rank) AS distinct_ranks,
           min(market_cap_rank) AS min_rank, max(market_cap_rank) AS max_rank
    FROM price_snapshots WHERE coin_id IS NOT NULL GROUP BY 1, 2
    HAVING count(DISTINCT market_cap_rank) > 1
)
SELECT r.*, l.market_cap_rank AS closing_rank
FROM r JOIN lpd l ON l.coin_id = r.coin_id AND l.full_date = r.full_date
