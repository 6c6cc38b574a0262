-- Per name (null names as one group), all non-null e-mails and phones as stored, sorted.
WITH names AS (
    SELECT name FROM contact_emails UNION SELECT name FROM contact_phones
), e AS (
    SELECT name, list(email ORDER BY email) FILTER (WHERE email IS NOT NULL) AS l
    FROM contact_emails GROUP BY name
), p AS (
    SELECT name, list(phone ORDER BY phone) FILTER (WHERE phone IS NOT NULL) AS l
    FROM contact_phones GROUP BY name
)
SELECT n.name, coalesce(e.l, []::VARCHAR[]) AS emails, coalesce(p.l, []::VARCHAR[]) AS phones
FROM names n
LEFT JOIN e ON e.name IS NOT DISTINCT FROM n.name
LEFT JOIN p ON p.name IS NOT DISTINCT FROM n.name
