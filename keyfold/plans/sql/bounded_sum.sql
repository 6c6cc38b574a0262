-- Sum of the non-negative values capped at 1000000000.
WITH s AS (SELECT sum(CAST(v AS HUGEINT)) AS t FROM number_rows WHERE v >= 0)
SELECT CAST(CASE WHEN t > 1000000000 THEN 1000000000 ELSE t END AS BIGINT) AS capped FROM s
