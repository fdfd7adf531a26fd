-- Each coin-day's prices; of rows with equal fetch times, the greatest in the remaining columns counts.
WITH priced AS (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS full_date,
    row_number() OVER (
      PARTITION BY coin_id, fetched_at
      ORDER BY coin_name DESC NULLS LAST, symbol DESC NULLS LAST, price_usd DESC, market_cap DESC NULLS LAST
    ) AS tie
  FROM price_snapshots
  WHERE coin_id IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(price_usd)
)
SELECT coin_id, full_date,
  arg_min(price_usd, fetched_at) FILTER (tie = 1) AS open_price,
  max(price_usd) AS high_price, min(price_usd) AS low_price,
  arg_max(price_usd, fetched_at) FILTER (tie = 1) AS close_price,
  count(DISTINCT fetched_at) AS fetches
FROM priced GROUP BY ALL
