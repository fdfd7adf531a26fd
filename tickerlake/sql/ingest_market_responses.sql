WITH acc AS (
    SELECT * FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM market_responses)
    WHERE http_status BETWEEN 200 AND 299 AND valid AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e:
        json_type(e) = 'OBJECT'
        AND coalesce(json_type(e, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(e, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(e, '$.symbol'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(e, '$.current_price'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.market_cap'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.market_cap_rank'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.total_volume'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.price_change_percentage_24h'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
    )), true)
), el AS (
    SELECT response_id, landed_at, requested_at, unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1) AS idx
    FROM acc
), rows AS (
    SELECT response_id, landed_at, idx,
           json_extract_string(e, '$.id') AS coin_id,
           json_extract_string(e, '$.name') AS coin_name,
           json_extract_string(e, '$.symbol') AS symbol,
           CAST(json_extract_string(e, '$.current_price') AS DOUBLE) AS price_usd,
           CAST(json_extract_string(e, '$.market_cap') AS DOUBLE) AS market_cap,
           CAST(json_extract_string(e, '$.market_cap_rank') AS BIGINT) AS market_cap_rank,
           CAST(json_extract_string(e, '$.total_volume') AS DOUBLE) AS volume_24h,
           CAST(json_extract_string(e, '$.price_change_percentage_24h') AS DOUBLE) AS price_change_24h,
           requested_at AS fetched_at
    FROM el
)
SELECT coin_id, coin_name, symbol, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h, fetched_at
FROM rows
