-- Values of output 1 (positive odd) as text lines.
SELECT row_id, CAST(v AS VARCHAR) AS line FROM number_rows WHERE v % 2 = 1
