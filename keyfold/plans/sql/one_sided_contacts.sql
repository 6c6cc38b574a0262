-- Names whose usable rows are all on one side, with that side's row count.
WITH r AS (
    SELECT name, 'e' AS s FROM contact_emails WHERE name IS NOT NULL AND email IS NOT NULL
    UNION ALL
    SELECT name, 'p' AS s FROM contact_phones WHERE name IS NOT NULL AND phone IS NOT NULL
), c AS (
    SELECT name, count(*) FILTER (WHERE s = 'e') AS ne, count(*) FILTER (WHERE s = 'p') AS np
    FROM r GROUP BY name
)
SELECT name, CASE WHEN np = 0 THEN 'email_only' ELSE 'phone_only' END AS side,
       CAST(greatest(ne, np) AS BIGINT) AS "values"
FROM c WHERE (ne = 0) <> (np = 0)
