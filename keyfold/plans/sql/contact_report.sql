-- Contact report: distinct usable captures per side, sorted by bytes, quoted, unescaped.
WITH e AS (
    SELECT DISTINCT email_row_id AS id, name, email AS v FROM contact_emails
    WHERE name IS NOT NULL AND email IS NOT NULL
), p AS (
    SELECT DISTINCT phone_row_id AS id, name, phone AS v FROM contact_phones
    WHERE name IS NOT NULL AND phone IS NOT NULL
), names AS (
    SELECT name FROM e UNION SELECT name FROM p
), el AS (
    SELECT name, '[' || string_agg('''' || v || '''', ', ' ORDER BY v) || ']' AS l FROM e GROUP BY name
), pl AS (
    SELECT name, '[' || string_agg('''' || v || '''', ', ' ORDER BY v) || ']' AS l FROM p GROUP BY name
)
SELECT n.name, n.name || '; ' || coalesce(el.l, '[]') || '; ' || coalesce(pl.l, '[]') AS line
FROM names n LEFT JOIN el ON el.name = n.name LEFT JOIN pl ON pl.name = n.name
