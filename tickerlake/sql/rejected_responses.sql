SELECT response_id, landed_at, http_status,
       CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_status'
            WHEN NOT valid THEN 'not_json'
            WHEN json_type(body) <> 'ARRAY'
              OR NOT coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
              THEN 'not_array'
            ELSE 'bad_value' END AS reason
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM market_responses)
WHERE NOT coalesce(http_status BETWEEN 200 AND 299 AND valid AND json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e:
        json_type(e) = 'OBJECT'
        AND coalesce(json_type(e, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(e, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(e, '$.symbol'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(e, '$.current_price'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.market_cap'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.market_cap_rank'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.total_volume'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(e, '$.price_change_percentage_24h'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
    )), true), false)
