-- Exact total of all values, and the same as a line.
SELECT CAST(sum(v) AS BIGINT) AS total, CAST(CAST(sum(v) AS BIGINT) AS VARCHAR) AS line FROM number_rows
