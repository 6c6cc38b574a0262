-- 'index value' lines for the routed rows.
SELECT row_id, CAST(v % 2 AS VARCHAR) || ' ' || CAST(v AS VARCHAR) AS line
FROM number_rows WHERE v % 2 IN (0, 1)
