-- Exact total and row count of both parity outputs.
WITH r AS (SELECT v, v % 2 AS part FROM number_rows WHERE v % 2 IN (0, 1))
SELECT CAST(p.part AS INTEGER) AS part, CAST(sum(r.v) AS BIGINT) AS total, CAST(count(r.v) AS BIGINT) AS rows
FROM range(2) AS p(part) LEFT JOIN r ON r.part = p.part GROUP BY p.part
