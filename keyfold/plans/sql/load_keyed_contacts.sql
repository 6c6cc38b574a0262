-- One row per distinct usable capture, keyed by name.
SELECT DISTINCT 'email' AS source, email_row_id AS row_id, name AS key, email AS value
FROM contact_emails WHERE name IS NOT NULL AND email IS NOT NULL
UNION ALL
SELECT DISTINCT 'phone' AS source, phone_row_id AS row_id, name AS key, phone AS value
FROM contact_phones WHERE name IS NOT NULL AND phone IS NOT NULL
