WITH latest AS (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS full_date
  FROM price_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY coin_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)
    ORDER BY fetched_at DESC, coin_name DESC NULLS LAST, symbol DESC NULLS LAST, price_usd DESC NULLS LAST,
      market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, volume_24h DESC NULLS LAST, price_change_24h DESC NULLS LAST
  ) = 1
), changes AS (
  SELECT coin_id, full_date, price_usd,
    (price_usd / lag(price_usd) OVER (PARTITION BY coin_id ORDER BY full_date) - 1) * 100 AS change
  FROM latest WHERE coin_id IS NOT NULL AND price_usd > 0 AND isfinite(price_usd)
), typical AS (
  SELECT *, sqrt(avg(change * change) OVER w) AS typical_change, count(change) OVER w AS n
  FROM changes
  WINDOW w AS (PARTITION BY coin_id ORDER BY full_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT coin_id, full_date, price_usd, change, typical_change
FROM typical WHERE n = 30 AND abs(change) > 3 * typical_change
