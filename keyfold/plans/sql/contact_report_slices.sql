-- Each name's sorted values of one side, in slices of 1,000.
WITH captures AS (
  SELECT DISTINCT name, 'email' AS side, email AS value, email_row_id AS row_id FROM contact_emails
  UNION ALL
  SELECT DISTINCT name, 'phone', phone, phone_row_id FROM contact_phones
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY name, side ORDER BY value, row_id) - 1 AS place
  FROM captures WHERE name IS NOT NULL AND value IS NOT NULL
)
SELECT name, side, place // 1000 AS slice, list(value ORDER BY place) AS contacts
FROM placed GROUP BY name, side, place // 1000
