-- The streamed running total, once all rows arrived, equals the exact total.
SELECT CAST(sum(v) AS BIGINT) AS total FROM number_rows
