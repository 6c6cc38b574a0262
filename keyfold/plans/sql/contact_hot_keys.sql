-- The 20 names with the most rows across both tables; ties broken by name.
WITH r AS (
    SELECT name, 1 AS e, 0 AS p FROM contact_emails WHERE name IS NOT NULL
    UNION ALL
    SELECT name, 0 AS e, 1 AS p FROM contact_phones WHERE name IS NOT NULL
), c AS (
    SELECT name, CAST(sum(e) AS BIGINT) AS n_emails, CAST(sum(p) AS BIGINT) AS n_phones,
           CAST(sum(e) + sum(p) AS BIGINT) AS n_total
    FROM r GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY n_total DESC, name) AS INTEGER) AS rank,
       name, n_emails, n_phones, n_total
FROM c ORDER BY n_total DESC, name LIMIT 20
