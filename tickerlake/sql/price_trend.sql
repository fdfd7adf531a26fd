SELECT coin_name,
       CAST(row_number() OVER (
           PARTITION BY coin_name
           ORDER BY fetched_at ASC NULLS LAST, coin_id ASC NULLS LAST, price_usd ASC NULLS LAST
       ) AS INTEGER) AS seq,
       fetched_at, price_usd
FROM price_snapshots
