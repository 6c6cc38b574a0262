-- Per name, every non-null phone as stored, sorted.
SELECT name, coalesce(list(phone ORDER BY phone) FILTER (WHERE phone IS NOT NULL), []::VARCHAR[]) AS phones
FROM contact_phones GROUP BY name
