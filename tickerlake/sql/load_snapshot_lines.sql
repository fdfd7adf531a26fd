WITH checked AS (
    SELECT load_id, line_no, j,
           NOT coalesce(
               json_type(j) = 'OBJECT'
               AND coalesce(json_type(j, '$.coin_id'), 'NULL') IN ('VARCHAR', 'NULL')
               AND coalesce(json_type(j, '$.coin_name'), 'NULL') IN ('VARCHAR', 'NULL')
               AND coalesce(json_type(j, '$.symbol'), 'NULL') IN ('VARCHAR', 'NULL')
               AND coalesce(json_type(j, '$.price_usd'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
               AND coalesce(json_type(j, '$.market_cap'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
               AND coalesce(json_type(j, '$.market_cap_rank'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
               AND coalesce(json_type(j, '$.volume_24h'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
               AND coalesce(json_type(j, '$.price_change_24h'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
               AND (coalesce(json_type(j, '$.fetched_at'), 'NULL') = 'NULL'
                    OR (json_type(j, '$.fetched_at') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(j, '$.fetched_at'),
                            '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})'))),
               false
           ) AS bad
    FROM (SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM snapshot_lines)
    WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''
)
SELECT json_extract_string(j, '$.coin_id') AS coin_id,
       json_extract_string(j, '$.coin_name') AS coin_name,
       json_extract_string(j, '$.symbol') AS symbol,
       CAST(json_extract_string(j, '$.price_usd') AS DOUBLE) AS price_usd,
       CAST(json_extract_string(j, '$.market_cap') AS DOUBLE) AS market_cap,
       CAST(json_extract_string(j, '$.market_cap_rank') AS BIGINT) AS market_cap_rank,
       CAST(json_extract_string(j, '$.volume_24h') AS DOUBLE) AS volume_24h,
       CAST(json_extract_string(j, '$.price_change_24h') AS DOUBLE) AS price_change_24h,
       CAST(json_extract_string(j, '$.fetched_at') AS TIMESTAMPTZ) AS fetched_at
FROM checked
WHERE load_id NOT IN (SELECT load_id FROM checked WHERE bad)
