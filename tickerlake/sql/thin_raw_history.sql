WITH dated AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS d FROM price_snapshots), ranked AS (
  SELECT *, d > (SELECT max(d) FROM dated) - 90 AS recent, row_number() OVER (
    PARTITION BY coin_id, coin_name, symbol, d
    ORDER BY fetched_at DESC, price_usd DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST,
      volume_24h DESC NULLS LAST, price_change_24h DESC NULLS LAST
  ) AS n
  FROM dated
)
SELECT * EXCLUDE (d, recent, n) FROM ranked WHERE recent OR n = 1
