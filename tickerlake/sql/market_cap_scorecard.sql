WITH raw AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date FROM price_snapshots),
t AS (
    SELECT snapshot_date,
           coalesce(sum(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END), 0.0) AS total
    FROM raw GROUP BY snapshot_date
)
SELECT snapshot_date,
       'Total Market Cap — ' || strftime(snapshot_date, '%Y-%m-%d') AS label,
       '$' || format('{:,}', CAST(round_even(total, 0) AS HUGEINT)) AS value
FROM t
