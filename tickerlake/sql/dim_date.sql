SELECT full_date,
       CAST(year(full_date) AS BIGINT) AS year,
       CAST(month(full_date) AS BIGINT) AS month,
       CAST(day(full_date) AS BIGINT) AS day
FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS full_date FROM price_snapshots)
