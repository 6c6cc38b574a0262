-- Distinct captures with a null name or value, with the reason.
SELECT DISTINCT 'email' AS source, email_row_id AS row_id, name, email AS value,
       CASE WHEN name IS NULL THEN 'null_name' ELSE 'null_value' END AS reason
FROM contact_emails WHERE name IS NULL OR email IS NULL
UNION ALL
SELECT DISTINCT 'phone' AS source, phone_row_id AS row_id, name, phone AS value,
       CASE WHEN name IS NULL THEN 'null_name' ELSE 'null_value' END AS reason
FROM contact_phones WHERE name IS NULL OR phone IS NULL
