-- Streamed odd lines, once all rows arrived, equal the odd rows report.
SELECT row_id, CAST(v AS VARCHAR) AS line FROM number_rows WHERE v % 2 = 1
