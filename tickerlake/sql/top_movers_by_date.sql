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
e AS (SELECT * FROM fct WHERE coin_id IS NOT NULL AND price_change_24h IS NOT NULL AND NOT isnan(price_change_24h)),
g AS (
    SELECT full_date, 'gainer' AS side,
           CAST(row_number() OVER (PARTITION BY full_date ORDER BY price_change_24h DESC, coin_id) AS INTEGER) AS position,
           coin_id, price_change_24h
    FROM e
), l AS (
    SELECT full_date, 'loser' AS side,
           CAST(row_number() OVER (PARTITION BY full_date ORDER BY price_change_24h ASC, coin_id) AS INTEGER) AS position,
           coin_id, price_change_24h
    FROM e
)
SELECT * FROM g WHERE position <= 5
UNION ALL
SELECT * FROM l WHERE position <= 5
