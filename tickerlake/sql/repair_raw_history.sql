WITH before AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date, count(*) AS n,
    coalesce(sum(market_cap) FILTER (NOT isnan(market_cap)), 0) AS cap
  FROM price_snapshots GROUP BY ALL
), after AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date, count(*) AS n,
    coalesce(sum(market_cap) FILTER (NOT isnan(market_cap)), 0) AS cap
  FROM (SELECT DISTINCT * FROM price_snapshots) GROUP BY ALL
)
SELECT snapshot_date, before.n AS rows_before, after.n AS rows_after, before.cap AS market_cap_before, after.cap AS market_cap_after
FROM before JOIN after USING (snapshot_date)
