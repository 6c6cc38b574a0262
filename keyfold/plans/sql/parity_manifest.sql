-- Row counts of parity outputs 0 and 1 and of rejected rows (null or negative odd).
WITH r AS (
    SELECT CASE WHEN v % 2 = 0 THEN '0' WHEN v % 2 = 1 THEN '1' ELSE 'rejected' END AS output
    FROM number_rows
)
SELECT o.output, CAST(count(r.output) AS BIGINT) AS rows
FROM (VALUES ('0'), ('1'), ('rejected')) AS o(output) LEFT JOIN r ON r.output = o.output
GROUP BY o.output
