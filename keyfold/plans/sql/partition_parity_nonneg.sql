-- Rows routed by remainder in 0..1, negative odd values included in output 1.
SELECT row_id, v, CAST(((v % 2) + 2) % 2 AS INTEGER) AS part FROM number_rows WHERE v IS NOT NULL
