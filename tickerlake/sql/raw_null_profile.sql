SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
       count(*) AS row_count,
       count(*) FILTER (WHERE coin_id IS NULL) AS null_coin_id,
       count(*) FILTER (WHERE coin_name IS NULL) AS null_coin_name,
       count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
       count(*) FILTER (WHERE price_usd IS NULL) AS null_price_usd,
       count(*) FILTER (WHERE market_cap IS NULL) AS null_market_cap,
       count(*) FILTER (WHERE market_cap_rank IS NULL) AS null_market_cap_rank,
       count(*) FILTER (WHERE volume_24h IS NULL) AS null_volume_24h,
       count(*) FILTER (WHERE price_change_24h IS NULL) AS null_price_change_24h,
       CAST(coalesce(sum(CAST(coalesce(isnan(price_usd), false) AS INTEGER)
                + CAST(coalesce(isnan(market_cap), false) AS INTEGER)
                + CAST(coalesce(isnan(volume_24h), false) AS INTEGER)
                + CAST(coalesce(isnan(price_change_24h), false) AS INTEGER)), 0) AS BIGINT) AS nan_values
FROM price_snapshots GROUP BY 1
