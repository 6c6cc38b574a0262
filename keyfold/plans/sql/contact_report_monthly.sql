-- Per name and calendar month, the values captured under that name for the first time.
WITH captures AS (
    SELECT name, 'email' AS source, email AS v, captured_at FROM contact_emails
    UNION ALL
    SELECT name, 'phone', phone, captured_at FROM contact_phones
), earliest AS (
    SELECT name, source, v, CAST(date_trunc('month', min(captured_at)) AS DATE) AS month
    FROM captures WHERE name IS NOT NULL AND v IS NOT NULL GROUP BY name, source, v
)
SELECT name, month,
    coalesce(list(v ORDER BY v) FILTER (source = 'email'), []) AS new_emails,
    coalesce(list(v ORDER BY v) FILTER (source = 'phone'), []) AS new_phones
FROM earliest GROUP BY name, month
