WITH latest AS (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS full_date
  FROM price_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY coin_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)
    ORDER BY fetched_at DESC, coin_name DESC NULLS LAST, symbol DESC NULLS LAST, price_usd DESC NULLS LAST,
      market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, volume_24h DESC NULLS LAST, price_change_24h DESC NULLS LAST
  ) = 1
), usable AS (
  SELECT coin_id, full_date, price_usd, market_cap,
    lag(price_usd) OVER w AS old_price, lag(market_cap) OVER w AS old_cap
  FROM latest
  WHERE coin_id IS NOT NULL AND price_usd > 0 AND isfinite(price_usd) AND market_cap > 0 AND isfinite(market_cap)
  WINDOW w AS (PARTITION BY coin_id ORDER BY full_date)
), growth AS (
  SELECT full_date, count(*) AS coins, sum(old_cap * price_usd / old_price) / sum(old_cap) AS growth
  FROM usable WHERE old_price IS NOT NULL GROUP BY full_date
)
SELECT full_date, coalesce(coins, 0) AS coins, 100 * product(coalesce(growth, 1)) OVER (ORDER BY full_date) AS index_level
FROM (SELECT DISTINCT full_date FROM latest) LEFT JOIN growth USING (full_date)
