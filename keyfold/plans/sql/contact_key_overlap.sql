-- Distinct non-null names in both tables, only among e-mails, only among phones.
WITH e AS (SELECT DISTINCT name FROM contact_emails WHERE name IS NOT NULL),
     p AS (SELECT DISTINCT name FROM contact_phones WHERE name IS NOT NULL)
SELECT 'both' AS category, CAST(count(*) AS BIGINT) AS names FROM e JOIN p USING (name)
UNION ALL
SELECT 'email_only', CAST(count(*) AS BIGINT) FROM e WHERE name NOT IN (SELECT name FROM p)
UNION ALL
SELECT 'phone_only', CAST(count(*) AS BIGINT) FROM p WHERE name NOT IN (SELECT name FROM e)
