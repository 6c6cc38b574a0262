-- Per non-null name, its sorted e-mails rendered as a quoted list.
SELECT name, '[' || coalesce(string_agg('''' || email || '''', ', ' ORDER BY email), '') || ']' AS quoted
FROM contact_emails WHERE name IS NOT NULL GROUP BY name
