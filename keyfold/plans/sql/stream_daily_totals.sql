-- Totals by UTC day, and over all days so far.
WITH days AS (
  SELECT CAST(created_at AS DATE) AS day, sum(CAST(v AS HUGEINT)) AS total FROM number_rows WHERE v IS NOT NULL GROUP BY ALL
)
SELECT day, CAST(total AS DECIMAL(38,0)) AS total, CAST(sum(total) OVER (ORDER BY day) AS DECIMAL(38,0)) AS running_total FROM days
