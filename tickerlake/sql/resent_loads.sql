WITH sig AS (
    SELECT load_id, string_agg(CAST(line_no AS VARCHAR) || chr(31) || line, chr(30) ORDER BY line_no) AS s
    FROM snapshot_lines GROUP BY load_id
), o AS (
    SELECT load_id, min(load_id) OVER (PARTITION BY s) AS original_load_id FROM sig
)
SELECT load_id, original_load_id FROM o WHERE load_id <> original_load_id
