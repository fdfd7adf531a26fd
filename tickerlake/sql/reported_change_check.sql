-- One price for each coin and fetch time, joined to every snapshot at least 24 hours later.
WITH prices AS (
  SELECT coin_id, fetched_at, price_usd
  FROM price_snapshots
  WHERE coin_id IS NOT NULL AND price_usd > 0 AND isfinite(price_usd)
  QUALIFY row_number() OVER (
    PARTITION BY coin_id, fetched_at
    ORDER BY coin_name DESC NULLS LAST, symbol DESC NULLS LAST, price_usd DESC
  ) = 1
), raw AS (SELECT *, fetched_at - INTERVAL 24 HOURS AS at FROM price_snapshots WHERE coin_id IS NOT NULL)
SELECT raw.coin_id, raw.fetched_at, raw.price_usd,
  CASE WHEN NOT isnan(price_change_24h) THEN price_change_24h END AS reported_change,
  prices.fetched_at AS earlier_at, prices.price_usd AS earlier_price,
  CASE WHEN raw.price_usd > 0 AND isfinite(raw.price_usd) THEN (raw.price_usd / prices.price_usd - 1) * 100 END AS computed_change
FROM raw ASOF LEFT JOIN prices ON raw.coin_id = prices.coin_id AND raw.at >= prices.fetched_at
