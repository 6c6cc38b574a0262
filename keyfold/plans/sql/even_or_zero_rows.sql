-- Even values kept, odd values replaced by zero.
SELECT row_id, CASE WHEN v % 2 = 0 THEN v WHEN v % 2 <> 0 THEN CAST(0 AS BIGINT) END AS out FROM number_rows
