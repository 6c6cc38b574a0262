-- Rows routed to output 0 (even) or 1 (positive odd) by signed remainder.
SELECT row_id, v, CAST(v % 2 AS INTEGER) AS part FROM number_rows WHERE v % 2 IN (0, 1)
