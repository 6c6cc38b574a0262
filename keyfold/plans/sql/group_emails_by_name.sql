-- Per name, every non-null e-mail as stored, sorted.
SELECT name, coalesce(list(email ORDER BY email) FILTER (WHERE email IS NOT NULL), []::VARCHAR[]) AS emails
FROM contact_emails GROUP BY name
