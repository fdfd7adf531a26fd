WITH g AS (SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h, fetched_at, count(*) AS n FROM price_snapshots GROUP BY ALL)
SELECT fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
       sum(n) AS row_count, count(DISTINCT coin_id) AS coin_count,
       coalesce(sum(n) FILTER (WHERE market_cap_rank IS NULL), 0) AS null_rank_rows,
       sum(n - 1) AS repeated_rows
FROM g GROUP BY fetched_at
